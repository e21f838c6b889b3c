"""An in-memory reference archive reader that decodes using only the standard library.

The member, header and null token rules are reimplemented here so that it does not inherit bugs from the library.
"""

import csv
import io
import re
import unicodedata
import zipfile
import zlib
from dataclasses import dataclass, field
from xml.dom import minidom

import pyarrow.parquet as pq

from mastline.sources import specs

SOURCES = {source.name: source for source in specs.SOURCES}

MEMBER_PATTERNS = {
    "estacoes_smp": r"(?is).*\.csv",
    "indicadores_rqual": r"(?is).*\.csv",
    "areas_locais": r"(?is).*codigos_nacionais_pgcn\.csv",
    "ibge_municipios": r"DTB_2023/RELATORIO_DTB_BRASIL_MUNICIPIO\.ods",
}
HEADERS = {
    "estacoes_smp": """codigo_ibge empresa_estacao numero_estacao geracao freq_tx_mhz largura_mhz potencia_w azimute
        latitude longitude data_licenciamento endereco""".split(),
    "indicadores_rqual": """ano mes codigo_ibge prestadora uf municipio servico tipo indicador resultado
        numero_de_medidas numero_de_coletores""".split(),
    "areas_locais": """co_municipio_ibge uf_cn nome_uf_cn no_municipio_uf cn dt_inicio_vigencia_cn dt_fim_vigencia_cn
        de_alteracao_regulamentar vigente""".split(),
    "ibge_municipios": ["codigo_municipio_completo", "nome_municipio", "uf", "nome_uf"],
}
_SHEET_NULL_PATTERN = (
    r"|#N/A|#N/A N/A|#NA|-?1\.#(IND|QNAN)|-?(NaN|nan)|<NA>|N/A|n/a|NA|NULL|null|None"
)
NULL_PATTERNS = {
    "estacoes_smp": "|NÃO IDENTIFICADA|#N/A|,",
    "indicadores_rqual": "|NÃO IDENTIFICADA",
    "areas_locais": _SHEET_NULL_PATTERN,
    "ibge_municipios": _SHEET_NULL_PATTERN,
}


def data_member(source_name: str, names: list[str]) -> int | None:
    return next(
        (
            i
            for i, name in enumerate(names)
            if re.fullmatch(MEMBER_PATTERNS[source_name], name)
        ),
        None,
    )


def column_names(header: list[str]) -> list[str]:
    names = []
    for cell in header:
        normalized = unicodedata.normalize("NFKD", cell).lower()
        words = "".join(
            char if char.isalnum() else " " for char in normalized if ord(char) < 128
        ).split()
        base_name = "_".join(words) or "col"
        candidates = [
            base_name,
            *(f"{base_name}_{suffix}" for suffix in range(2, len(header) + 2)),
        ]
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return names


@dataclass
class DecodedArchive:
    archive: dict
    status: str
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    @property
    def id(self) -> int:
        return self.archive["archive_id"]

    @property
    def source(self) -> specs.Source | None:
        return SOURCES.get(self.archive["source_name"])

    @property
    def columns(self) -> list[str]:
        return column_names(self.header)

    def values(self, column: str) -> list[str]:
        index = self.columns.index(column)
        return [record[index] if index < len(record) else "" for record in self.records]

    def table_rows(self) -> list[tuple]:
        columns = [
            self.values(name) if name in self.columns else [""] * len(self.records)
            for name in HEADERS[self.source.name]
        ]
        is_null = re.compile(NULL_PATTERNS[self.source.name]).fullmatch
        return [
            (self.id, *(None if is_null(value) else value for value in row))
            for row in zip(*columns)
        ]


def decode_archives(data_dir: str) -> list[DecodedArchive]:
    """Decode all source archives in `data_dir`, ordered by landing time and archive ID."""
    archives = pq.read_table(f"{data_dir}/source_archives.parquet").to_pylist()
    return [
        decode(archive)
        for archive in sorted(
            archives, key=lambda row: (row["landed_at"], row["archive_id"])
        )
    ]


def get_accepted_archives(data_dir: str, sources=specs.SOURCES) -> list[DecodedArchive]:
    return [
        file
        for file in decode_archives(data_dir)
        if file.status == "accepted" and file.source in sources
    ]


def decode(archive: dict) -> DecodedArchive:
    source = SOURCES.get(archive["source_name"])
    if source is None:
        return DecodedArchive(archive, "unknown_source")
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        index = data_member(source.name, zip_file.namelist())
        if index is None:
            return DecodedArchive(archive, "no_member")
        data = zip_file.read(zip_file.infolist()[index])
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError):
        return DecodedArchive(archive, "unreadable")
    try:
        if source.is_workbook:
            header, *records = _parse_sheet(data)[6:]
        else:
            text = io.StringIO(data.decode("utf-8-sig"), newline="")
            header, *records = filter(None, csv.reader(text, delimiter=";"))
    except (ValueError, zipfile.BadZipFile):
        return DecodedArchive(archive, "malformed")

    matched_columns = set(HEADERS[source.name]) & set(column_names(header))
    if not header or (
        not source.is_workbook and any(len(record) > len(header) for record in records)
    ):
        return DecodedArchive(archive, "malformed")
    if (source is specs.MUNICIPALITIES and len(matched_columns) < 4) or (
        source is specs.AREA_CODES and not matched_columns
    ):
        return DecodedArchive(archive, "missing_columns")
    if source is specs.AREA_CODES and not records:
        return DecodedArchive(archive, "empty")
    return DecodedArchive(archive, "accepted", header, list(filter(None, records)))


def _parse_sheet(data: bytes) -> list[list[str]]:
    document = minidom.parseString(
        zipfile.ZipFile(io.BytesIO(data)).read("content.xml")
    )
    rows = []
    for row in document.getElementsByTagName("table:table")[0].getElementsByTagName(
        "table:table-row"
    ):
        cells = []
        for cell in row.childNodes:
            raw_value = cell.getAttribute("office:value")
            repeats = int(cell.getAttribute("table:number-columns-repeated") or 1)
            cells += [raw_value.removesuffix(".0") or _extract_text(cell)] * repeats
        while cells and not cells[-1]:
            cells.pop()
        rows += [cells] * int(row.getAttribute("table:number-rows-repeated") or 1)
    return rows


def _extract_text(node) -> str:
    if node.nodeType == node.TEXT_NODE:
        return node.data
    if node.tagName == "text:s":
        return " " * int(node.getAttribute("text:c") or 1)
    return (
        "\t"
        if node.tagName == "text:tab"
        else "".join(map(_extract_text, node.childNodes))
    )
