"""The business rules that the models apply, with the regulatory values as defaults."""

from dataclasses import dataclass

GENERATIONS = ("2G", "3G", "4G", "5G")
INDICATORS = ("IND1", "IND2", "IND3", "IND4", "IND5", "IND6", "IND7", "IND8")

# Municipality codes of the 26 state capitals and the federal capital.
CAPITALS = (
    1100205,
    1200401,
    1302603,
    1400100,
    1501402,
    1600303,
    1721000,
    2111300,
    2211001,
    2304400,
    2408102,
    2507507,
    2611606,
    2704302,
    2800308,
    2927408,
    3106200,
    3205309,
    3304557,
    3550308,
    4106902,
    4205407,
    4314902,
    5002704,
    5103403,
    5208707,
    5300108,
)


@dataclass(frozen=True)
class Rules:
    """Business rules that can be configured without editing a model."""

    service: str = "Telefonia Móvel"
    """The service to filter indicators by. Matched exactly, without trimming."""

    service_code: str = "SMP"
    """The code for that service in model output."""

    indicator_type: str = "Indicador IQS"
    """The indicator type to filter by. Matched exactly, without trimming."""

    sampled_indicators: tuple[str, ...] = ("IND4", "IND5", "IND6", "IND7")
    """The indicators that come from field measurements and therefore determine the sample size."""

    min_measurements: int = 109
    """The minimum sample size for statistical validity."""

    first_period: int = 202407
    """The first month included in the indicator mart, as yyyyMM."""

    capitals: tuple[int, ...] = CAPITALS
    """The municipalities that the city mart flags as capitals."""


DEFAULT_RULES = Rules()
