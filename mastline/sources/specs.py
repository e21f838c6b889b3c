"""Specifications for the four published sources: archive layout, expected columns and validation rules."""

from collections.abc import Sequence
from dataclasses import dataclass

NOT_IDENTIFIED = "NÃO IDENTIFICADA"

# Null tokens written by spreadsheets and statistics tools.
SPREADSHEET_NULLS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class Source:
    """Configuration for reading one source's archives."""

    name: str

    published_as: str
    """File name of the archive as published for download."""

    member: str
    """Case-insensitive suffix of the data member's name, or its exact name for a workbook."""

    columns: tuple[str, ...]
    """Columns always present in the raw table. Those missing from a file are filled with nulls."""

    null_tokens: tuple[str, ...]
    """Values treated as null when they match an entire field."""

    file_columns: tuple[str, ...] | None = None
    """Names of `columns` in the source files, if different."""

    keeps_other_columns: bool = False
    """Whether extra columns found in a file are also stored."""

    is_monthly: bool = False
    """Whether rows have year (`ano`) and month (`mes`) columns. If so, the raw table adds a typed period column."""

    min_known_columns: int = 0
    """Minimum number of `columns` a file must contain to be accepted."""

    min_records: int = 0
    """Minimum number of records a file must contain to be accepted."""

    banner_rows: int | None = None
    """Number of rows to skip above a workbook's header. CSV sources leave this unset."""

    inference_sample: int = 10_000
    """Number of leading records sampled for type inference."""

    @property
    def table(self) -> str:
        return f"raw.{self.name}"

    @property
    def is_workbook(self) -> bool:
        return self.banner_rows is not None

    @property
    def known_headers(self) -> tuple[str, ...]:
        return self.file_columns or self.columns

    def other_columns(self, observed_columns: Sequence[str]) -> list[str]:
        """Return the observed columns that the raw table stores in addition to its declared ones."""
        return [
            name
            for name in observed_columns
            if self.keeps_other_columns and name not in self.known_headers
        ]

    def data_member(self, member_names: Sequence[str]) -> int | None:
        """Return the index of the first matching data member, or None. Names must be in archive order."""
        for index, name in enumerate(member_names):
            if (
                name == self.member
                if self.is_workbook
                else name.lower().endswith(self.member.lower())
            ):
                return index
        return None


STATIONS = Source(
    name="estacoes_smp",
    published_as="estacoes_smp.zip",
    member=".csv",
    columns=(
        "codigo_ibge",
        "empresa_estacao",
        "numero_estacao",
        "geracao",
        "freq_tx_mhz",
        "largura_mhz",
        "potencia_w",
        "azimute",
        "latitude",
        "longitude",
        "data_licenciamento",
        "endereco",
    ),
    null_tokens=("", NOT_IDENTIFIED, "#N/A", ","),
    keeps_other_columns=True,
    inference_sample=400_000,
)

INDICATORS = Source(
    name="indicadores_rqual",
    published_as="indicadores_rqual.zip",
    member=".csv",
    columns=(
        "ano",
        "mes",
        "codigo_ibge",
        "prestadora",
        "uf",
        "municipio",
        "servico",
        "tipo",
        "indicador",
        "resultado",
        "numero_de_medidas",
        "numero_de_coletores",
    ),
    null_tokens=("", NOT_IDENTIFIED),
    keeps_other_columns=True,
    is_monthly=True,
)

AREA_CODES = Source(
    name="areas_locais",
    published_as="areaslocais.zip",
    member="CODIGOS_NACIONAIS_PGCN.CSV",
    columns=(
        "co_municipio_ibge",
        "uf_cn",
        "nome_uf_cn",
        "no_municipio_uf",
        "cn",
        "dt_inicio_vigencia_cn",
        "dt_fim_vigencia_cn",
        "de_alteracao_regulamentar",
        "vigente",
    ),
    null_tokens=SPREADSHEET_NULLS,
    min_known_columns=1,
    min_records=1,
)

MUNICIPALITIES = Source(
    name="ibge_municipios",
    published_as="DTB_2023.zip",
    member="DTB_2023/RELATORIO_DTB_BRASIL_MUNICIPIO.ods",
    columns=("codigo_municipio_completo", "nome_municipio", "cod_uf", "uf"),
    file_columns=("codigo_municipio_completo", "nome_municipio", "uf", "nome_uf"),
    null_tokens=SPREADSHEET_NULLS,
    min_known_columns=4,
    banner_rows=6,
)

SOURCES = (STATIONS, INDICATORS, AREA_CODES, MUNICIPALITIES)
FACT_SOURCES = (STATIONS, INDICATORS)
CSV_SOURCES = (STATIONS, INDICATORS, AREA_CODES)
