"""Area code history. Validity intervals use only start dates, as the published end dates cause overlaps and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_sub,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from mastline.functions import sql
from mastline.functions.periods import period_start_date
from mastline.operators.ordering import join_as_of
from mastline.plans.entities import unpivot_reports


def deduplicate_assignments(raw: DataFrame) -> DataFrame:
    """Return one `cn` per `cod_ibge` and `valid_from`, keeping the highest if several start on the same day."""
    assignments = raw.select(
        expr(sql.municipality_code("co_municipio_ibge")).alias("cod_ibge"),
        expr(sql.strict_integer("cn")).alias("cn"),
        expr(sql.parse_date("dt_inicio_vigencia_cn")).alias("valid_from"),
    )
    return (
        assignments.dropna()
        .groupBy("cod_ibge", "valid_from")
        .agg(F.max("cn").alias("cn"))
    )


def build_validity_intervals(raw: DataFrame) -> DataFrame:
    """Build versioned area code intervals per municipality, without gaps or overlaps. The last is open-ended."""
    municipality_window = Window.partitionBy("cod_ibge").orderBy("valid_from")
    return (
        deduplicate_assignments(raw)
        .withColumn("before", lag("cn").over(municipality_window))
        .filter("cn IS DISTINCT FROM before")
        .select(
            "cod_ibge",
            row_number().over(municipality_window).alias("version"),
            "cn",
            "valid_from",
            date_sub(lead("valid_from").over(municipality_window), 1).alias("valid_to"),
        )
    )


def get_codes_as_of(
    reports: DataFrame, raw: DataFrame, current_codes: DataFrame
) -> DataFrame:
    """Return the start-of-month and current area codes for each month and municipality with readings."""
    monthly_counts = (
        unpivot_reports(reports)
        .groupBy("mesdatper", col("codigo_ibge").alias("cod_ibge"))
        .agg(count("*").alias("readings"))
        .withColumn("valid_from", period_start_date(col("mesdatper")))
    )
    return (
        join_as_of(
            monthly_counts,
            deduplicate_assignments(raw),
            ["cod_ibge"],
            "valid_from",
            "cn",
        )
        .withColumnRenamed("cn", "cn_then")
        .join(current_codes.withColumnRenamed("cn", "cn_now"), "cod_ibge", "left")
        .select(
            "mesdatper",
            col("cod_ibge").alias("codigo_ibge"),
            "readings",
            "cn_then",
            "cn_now",
        )
        .withColumn("differs", ~equal_null("cn_then", "cn_now"))
    )


def find_suspect_codes(raw: DataFrame) -> DataFrame:
    """Check the current area code `cn` that staging selects, returning one row per municipality and failed check.

    `doubt` names the issue: no row is active, the selected row has no code, active rows have conflicting codes,
    the selected row has an end date, or an inactive row starts later with a different code.
    """
    assignments = raw.select(
        expr(sql.municipality_code("co_municipio_ibge")).alias("cod_ibge"),
        expr(sql.strict_integer("cn")).alias("cn"),
        expr(sql.parse_date("dt_inicio_vigencia_cn")).alias("start"),
        expr(sql.parse_date("dt_fim_vigencia_cn")).isNull().alias("is_open"),
        (expr(sql.cleaned("vigente")) == "SIM").alias("in_force"),
    )
    is_active = col("in_force")
    codes = assignments.groupBy("cod_ibge").agg(
        F.max(when(is_active, struct("start", "cn", "is_open"))).alias("picked"),
        F.max(struct("start", "cn")).alias("newest"),
        F.min(when(is_active, col("cn"))).alias("lowest_in_force"),
        F.max(when(is_active, col("cn"))).alias("highest_in_force"),
    )
    checks = {
        "none_in_force": isnull("picked"),
        "no_code": isnotnull("picked") & isnull("picked.cn"),
        "several_in_force": col("lowest_in_force") < col("highest_in_force"),
        "has_end_date": ~col("picked.is_open"),
        "superseded": (col("newest.start") > col("picked.start"))
        & (col("newest.cn") != col("picked.cn")),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return codes.filter("cod_ibge IS NOT NULL").select(
        "cod_ibge", "picked.cn", explode(failed_checks).alias("doubt")
    )
