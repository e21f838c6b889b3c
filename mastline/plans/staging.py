"""Staging models that cast and clean the raw tables.

Each function takes input table names and returns Spark SQL, because only SQL can define a catalog view that
reflects changes to its source tables. `Model.apply` runs the same SQL over DataFrames. Code columns may be
numeric or string.
"""

from mastline.functions import sql
from mastline.rules import INDICATORS, Rules

INDICATOR_COLUMNS = tuple(indicator.lower() for indicator in INDICATORS)


def is_mobile(rules: Rules) -> str:
    """Return a SQL predicate for raw mobile quality rows. Values are compared untrimmed to allow Parquet pushdown."""
    return f"(servico = {sql.literal(rules.service)} AND tipo = {sql.literal(rules.indicator_type)})"


def municipalities(raw: str, rules: Rules) -> str:
    """Return SQL that casts and trims municipalities. Duplicate and null codes are kept for the checks to detect."""
    return f"""
        SELECT {sql.municipality_code("codigo_municipio_completo")} AS cod_ibge,
               {sql.trimmed("nome_municipio")} AS municipio,
               {sql.strict_integer("cod_uf")} AS cod_uf,
               {sql.trimmed("uf")} AS uf
        FROM {raw}"""


def area_codes(raw: str, rules: Rules) -> str:
    """Return SQL that picks each municipality's active area code by latest start date, then by highest code.

    Nulls sort first within a struct, so `max` over the (start date, area code) pair selects the right row. Partial
    aggregation does this before the shuffle, regardless of how many rows a municipality has.
    """
    start_date = sql.parse_date("dt_inicio_vigencia_cn")
    return f"""
        SELECT {sql.municipality_code("co_municipio_ibge")} AS cod_ibge,
               max(struct({start_date} AS start, {sql.strict_integer("cn")} AS cn)).cn AS cn
        FROM {raw}
        WHERE {sql.cleaned("vigente")} = 'SIM'
        GROUP BY ALL"""


def stations(raw: str, rules: Rules) -> str:
    """Every licence row with a clean carrier and generation. All other columns, also future ones, pass through."""
    return f"""
        SELECT {sql.municipality_code("codigo_ibge")} AS codigo_ibge,
               {sql.cleaned("empresa_estacao")} AS prestadora,
               string(numero_estacao) AS numero_estacao,
               {sql.cleaned("geracao")} AS geracao,
               * EXCEPT (codigo_ibge, empresa_estacao, numero_estacao, geracao)
        FROM {raw}"""


def indicators(raw: str, rules: Rules) -> str:
    """Return SQL that pivots indicators to one row per month, carrier and municipality spelling in one shuffle.

    Duplicate indicators resolve to their maximum result. The sample size is the minimum across the sampled
    indicators that were reported, and is statistically valid if it is at least `rules.min_measurements`.
    """

    def max_for_indicator(measure: str, indicator: str) -> str:
        return f"max({measure}) FILTER (WHERE indicador = {sql.literal(indicator)})"

    def min_sample_count(measure: str) -> str:
        return f"least(NULL, {', '.join(max_for_indicator(measure, name) for name in rules.sampled_indicators)})"

    results_sql = ", ".join(
        f"{max_for_indicator('valor', name)} AS {name.lower()}" for name in INDICATORS
    )
    return f"""
        SELECT {sql.period_key("ano", "mes")} AS mesdatper, ano, mes, {sql.literal(rules.service_code)} AS servico,
               prestadora, codigo_ibge, uf, municipio, {results_sql},
               {min_sample_count("medidas")} AS numero_medidas,
               {min_sample_count("coletores")} AS numero_coletores,
               if({min_sample_count("medidas")} >= {rules.min_measurements}, 1, 0) AS validade_estatistica
        FROM (
            SELECT {sql.strict_integer("ano")} AS ano,
                   {sql.strict_integer("mes")} AS mes,
                   {sql.municipality_code("codigo_ibge")} AS codigo_ibge,
                   {sql.cleaned("prestadora")} AS prestadora,
                   {sql.trimmed("uf")} AS uf,
                   {sql.trimmed("municipio")} AS municipio,
                   {sql.cleaned("indicador")} AS indicador,
                   {sql.parse_result("resultado")} AS valor,
                   {sql.parse_count("numero_de_medidas")} AS medidas,
                   {sql.parse_count("numero_de_coletores")} AS coletores
            FROM {raw}
            WHERE {is_mobile(rules)}
        )
        GROUP BY ano, mes, prestadora, codigo_ibge, uf, municipio"""
