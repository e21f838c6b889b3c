"""Mart reconciliation audits: find fact rows that are dropped or counted more than once.

Facts are aggregated by code before joining to a dimension, so unknown or null codes do not cause join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from mastline.functions import sql
from mastline.functions.generations import count_column, generation_mask
from mastline.operators.relational import (
    join_null_safe,
    join_dimension,
    stack_columns,
    union_all,
)
from mastline.plans.entities import STATION_KEY
from mastline.plans.marts import STATION_COUNT_EXPRS
from mastline.rules import DEFAULT_RULES, GENERATIONS, INDICATORS, Rules


def find_unmatched_codes(
    staged: DataFrame, municipalities: DataFrame, area_codes: DataFrame
) -> DataFrame:
    """Return the codes in a staged fact table that have no matching municipality or area code, with row counts."""
    code_counts = staged.groupBy("codigo_ibge").agg(
        count("*").alias("row_count"), count_distinct("prestadora").alias("carriers")
    )
    problem = when(isnull("registered"), "no_municipality").when(
        isnull("cn"), "no_area_code"
    )
    return (
        _with_registered_flag(code_counts, municipalities)
        .join(
            area_codes.withColumnRenamed("cod_ibge", "codigo_ibge"),
            "codigo_ibge",
            "left",
        )
        .select("codigo_ibge", problem.alias("problem"), "row_count", "carriers")
        .filter("problem IS NOT NULL")
    )


def build_station_funnel(licences: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count licence rows by outcome: included in the station marts, or the first reason they are dropped."""
    generation = col("geracao")
    pre_join_reason = when(generation.isNull(), "no_generation")
    post_join_reason = when(~generation.isin(*GENERATIONS), "other_generation").when(
        isnull("numero_estacao"), "no_number"
    )
    return _build_funnel(
        licences, pre_join_reason, col("codigo_ibge"), post_join_reason, municipalities
    )


def build_indicator_funnel(
    raw: DataFrame, municipalities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count raw indicator rows by outcome: included in the indicator mart, or the first reason they are dropped."""
    period = expr(sql.period_key(sql.strict_integer("ano"), sql.strict_integer("mes")))
    pre_join_reason = _first_failed_condition(
        other_service=col("servico") == rules.service,
        other_type=col("tipo") == rules.indicator_type,
    )
    post_join_reason = _first_failed_condition(
        early_period=period >= rules.first_period,
        other_indicator=expr(sql.cleaned("indicador")).isin(*INDICATORS),
        no_result=expr(sql.parse_result("resultado")).isNotNull(),
    )
    return _build_funnel(
        raw,
        pre_join_reason,
        expr(sql.municipality_code("codigo_ibge")),
        post_join_reason,
        municipalities,
    )


def reconcile_station_marts(
    national_mart: DataFrame,
    state_mart: DataFrame,
    city_mart: DataFrame,
    licences: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Per carrier and generation, the three marts' totals beside the true number of distinct station numbers."""
    station_masks = licences.groupBy(
        col("codigo_ibge").alias("cod_ibge"), *STATION_KEY
    ).agg(generation_mask().alias("mask"))
    distinct_counts = (
        join_dimension(
            station_masks, municipalities.select("cod_ibge"), "cod_ibge", "left_semi"
        )
        .groupBy(STATION_KEY)
        .agg(bit_or("mask").alias("generations"))
        .groupBy("prestadora")
        .agg(*map(expr, STATION_COUNT_EXPRS))
    )
    inputs = {
        "national_total": national_mart,
        "state_total": state_mart,
        "city_total": city_mart,
        "distinct_numbers": distinct_counts,
    }
    count_columns = {generation: count_column(generation) for generation in GENERATIONS}
    return (
        union_all(
            df.select("prestadora", stack_columns(count_columns, "geracao", name))
            for name, df in inputs.items()
        )
        .groupBy("prestadora", "geracao")
        .agg(*(F.sum(name).alias(name) for name in inputs))
        .filter("national_total IS NOT NULL")
        .withColumn("overcount", col("national_total") - col("distinct_numbers"))
    )


def find_indicator_mart_duplicates(
    staged: DataFrame, municipalities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate indicator mart keys, broken down by cause: spelling variants or duplicate municipality rows."""
    key_columns = ["mesdatper", "cod_ibge", "prestadora"]
    spellings = array_join(sort_array(collect_set("municipio")), "|")
    mart_rows = col("staged_rows") * col("municipality_rows")
    reports = staged.filter(col("mesdatper") >= rules.first_period).withColumnRenamed(
        "codigo_ibge", "cod_ibge"
    )
    duplicate_keys = (
        reports.groupBy(key_columns)
        .agg(count("*").alias("staged_rows"))
        .join(
            municipalities.groupBy("cod_ibge").agg(
                count("*").alias("municipality_rows")
            ),
            "cod_ibge",
        )
        .filter(mart_rows > 1)
    )
    return (
        join_null_safe(
            reports.select(*key_columns, "municipio"),
            duplicate_keys.hint("rebalance"),
            key_columns,
        )
        .groupBy(
            *key_columns,
            mart_rows.alias("mart_rows"),
            "staged_rows",
            "municipality_rows"
        )
        .agg(spellings.alias("spellings"))
    )


def _first_failed_condition(**conditions: Column) -> Column:
    """Return the name of the first condition that is false or null, or null if all pass."""
    return coalesce(
        *(
            when(condition, None).otherwise(name)
            for name, condition in conditions.items()
        )
    )


def _build_funnel(
    facts: DataFrame,
    pre_join_reason: Column,
    join_key: Column,
    post_join_reason: Column,
    municipalities: DataFrame,
) -> DataFrame:
    """Count rows by outcome, given the drop reasons that apply before and after the municipality join."""
    reaches_join = isnull("earlier")
    reason_counts = (
        facts.withColumn("earlier", pre_join_reason)
        .groupBy(
            "earlier",
            when(reaches_join, join_key).alias("codigo_ibge"),
            when(reaches_join, post_join_reason).alias("later"),
        )
        .count()
    )
    outcome = coalesce(
        "earlier",
        _first_failed_condition(no_municipality=col("registered")),
        "later",
        lit("counted"),
    )
    outcome_counts = (
        _with_registered_flag(reason_counts, municipalities)
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"))
    )
    # There are at most seven outcomes, so it is safe to collect them into a single row with their total.
    return (
        outcome_counts.agg(
            collect_list(struct("outcome", "row_count")).alias("all"),
            F.sum("row_count").alias("total"),
        )
        .select(inline("all"), "total")
        .select(
            "outcome", "row_count", (col("row_count") / col("total")).alias("share")
        )
    )


def _with_registered_flag(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    registered_codes = municipalities.select(
        col("cod_ibge").alias("codigo_ibge"), lit(True).alias("registered")
    )
    return df.join(registered_codes.distinct(), "codigo_ibge", "left")
