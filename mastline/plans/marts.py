"""The marts: stations per carrier and generation at three levels, and monthly quality with its geography.

No dimension is broadcast by hint, since the register grows with the facts; Spark broadcasts one when it has
measured it as small. Facts are reduced before they meet a dimension, so the largest city is no hot key.
"""

from mastline.functions import sql
from mastline.functions.generations import count_column
from mastline.plans.staging import INDICATOR_COLUMNS
from mastline.rules import GENERATIONS, Rules

COUNT_COLUMNS = tuple(map(count_column, GENERATIONS))

# Assumes station numbers are unique per group. Null if the generation is absent, 0 if all its numbers are null.
STATION_COUNT_EXPRS = tuple(
    f"sum(int(numero_estacao IS NOT NULL)) FILTER (WHERE generations & {bit} > 0) AS {count_column(generation)}"
    for generation, bit in sql.GENERATION_BITS.items()
)
_STATION_COUNTS_SQL = ", ".join(STATION_COUNT_EXPRS)


def stations_by_carrier(stations: str, municipalities: str, rules: Rules) -> str:
    """Return SQL that sums city counts into national counts. A station number listed in two cities counts twice."""
    return f"""
        SELECT prestadora, {", ".join(f"sum({name}) AS {name}" for name in COUNT_COLUMNS)}
        FROM ({_city_counts_sql(stations, municipalities)})
        GROUP BY prestadora"""


def stations_by_state(
    stations: str, municipalities: str, area_codes: str, rules: Rules
) -> str:
    """Return SQL for counts by state and area code, deduplicating station numbers across each group's cities."""
    return f"""
        SELECT uf, cod_uf, cod_area, prestadora, {_STATION_COUNTS_SQL}
        FROM (
            SELECT uf, cod_uf, cod_area, prestadora, numero_estacao, bit_or(generations) AS generations
            FROM ({_city_stations_sql(stations)})
            JOIN ({regions_sql(municipalities, area_codes)}) USING (cod_ibge)
            GROUP BY ALL
        )
        GROUP BY ALL"""


def stations_by_city(
    stations: str, municipalities: str, area_codes: str, rules: Rules
) -> str:
    """Return SQL for station counts by municipality, with its area code and a capital flag."""
    return f"""
        SELECT uf, cod_uf, cn AS cod_area, cod_ibge, municipio AS cidade,
               if(cod_ibge IN ({sql.format_literals(rules.capitals)}), 'SIM', 'NÃO') AS capital,
               prestadora, {", ".join(COUNT_COLUMNS)}
        FROM ({_city_counts_sql(stations, municipalities)})
        LEFT JOIN {area_codes} USING (cod_ibge)"""


def monthly_quality(
    indicators: str, municipalities: str, area_codes: str, rules: Rules
) -> str:
    """Return SQL that enriches staged indicators from `rules.first_period` on with city name, state and area code.

    Invalid samples are flagged, not dropped. A duplicate code in the municipality dimension causes join fan-out.
    """
    return f"""
        SELECT mesdatper, ano, mes, servico, prestadora, cn, cod_ibge, uf, cod_uf, municipio AS cidade,
               {", ".join(INDICATOR_COLUMNS)}, numero_medidas, numero_coletores, validade_estatistica
        FROM (
            SELECT codigo_ibge AS cod_ibge, * EXCEPT (codigo_ibge, uf, municipio)
            FROM {indicators}
            WHERE mesdatper >= {rules.first_period}
        )
        JOIN {municipalities} USING (cod_ibge)
        LEFT JOIN {area_codes} USING (cod_ibge)"""


def regions_sql(municipalities: str, area_codes: str) -> str:
    """Return SQL that maps each municipality code to its states and area code.

    The result is joined to station-level rows, so it is rebalanced; see `relational.join_dimension` for the reason.
    """
    return f"""
        SELECT /*+ REBALANCE */ cod_ibge, uf, cod_uf, cn AS cod_area
        FROM (SELECT DISTINCT cod_ibge, uf, cod_uf FROM {municipalities})
        LEFT JOIN {area_codes} USING (cod_ibge)"""


def _city_stations_sql(stations: str) -> str:
    """Return SQL for the generation bitmask per city, carrier and station. The station key avoids large-city skew."""
    mask = f"bit_or({sql.generation_bit('geracao')})"
    return f"""
        SELECT codigo_ibge AS cod_ibge, prestadora, numero_estacao, {mask} AS generations
        FROM {stations}
        GROUP BY ALL
        HAVING {mask} IS NOT NULL"""


def _city_counts_sql(stations: str, municipalities: str) -> str:
    return f"""
        SELECT *
        FROM (SELECT cod_ibge, prestadora, {_STATION_COUNTS_SQL} FROM ({_city_stations_sql(stations)}) GROUP BY ALL)
        JOIN (SELECT DISTINCT cod_ibge, municipio, cod_uf, uf FROM {municipalities}) USING (cod_ibge)"""
