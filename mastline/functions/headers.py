"""Normalization of raw headers into column names."""

import itertools
import re
import unicodedata
from collections.abc import Iterable


def column_name(header: str) -> str:
    """Convert a header to ASCII snake_case, e.g. `Freq. Tx (MHz)` becomes `freq_tx_mhz`."""
    ascii_header = "".join(filter(str.isascii, unicodedata.normalize("NFKD", header)))
    return "_".join(re.findall("[a-z0-9]+", ascii_header.lower())) or "col"


def column_names(headers: Iterable[str]) -> list[str]:
    """Return a unique name per header. From left to right, duplicates get the first unused suffix `_2`, `_3`, ..."""
    names: dict[str, None] = {}
    for base_name in map(column_name, headers):
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
        )
        names[next(candidate for candidate in candidates if candidate not in names)] = (
            None
        )
    return list(names)
