"""Builders for small input tables and archives. All test data here, including the corrupt files, is synthetic."""

import csv
import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from mastline.sources import specs

_COLUMNS_BY_TYPE = {
    pa.int64(): "codigo_ibge codigo_municipio_completo co_municipio_ibge archive_id update_id file_id change_id",
    pa.int32(): "azimute ano mes cod_uf cn",
    pa.float64(): "freq_tx_mhz largura_mhz potencia_w latitude longitude",
    pa.timestamp("us"): "landed_at published_at received_at",
    pa.date32(): "edition_date",
    pa.binary(): "content",
    pa.bool_(): "finished removed",
}
_TYPE_BY_COLUMN = {
    column: dtype
    for dtype, columns in _COLUMNS_BY_TYPE.items()
    for column in columns.split()
}
COLUMNS = {source.name: source.columns for source in specs.SOURCES} | {
    "source_archives": (
        "archive_id",
        "source_name",
        "file_name",
        "landed_at",
        "content",
    ),
    "indicator_updates": (
        "update_id",
        "published_at",
        "received_at",
        *specs.INDICATORS.columns,
    ),
    "station_editions": ("edition_date", *specs.STATIONS.columns[:4]),
    "landed_files": ("file_id", "source_name", "finished", "content"),
    "dimension_changes": tuple(
        "change_id published_at received_at source_name codigo_ibge removed nome_municipio cod_uf uf cn".split()
    ),
}

STATION_HEADER = ["Código IBGE", "Empresa Estação", "Número Estação", "Geração"]
INDICATOR_HEADER = [
    "Ano",
    "Mês",
    "Código IBGE",
    "Prestadora",
    "UF",
    "Município",
    "Serviço",
    "Tipo",
    "Indicador",
    "Resultado",
    "Número de Medidas",
    "Número de Coletores",
]
AREA_HEADER = ["CO_MUNICIPIO_IBGE", "CN", "DT_INÍCIO_VIGÊNCIA_CN", "Vigente?"]
MUNICIPALITY_HEADER = ["Código Município Completo", "Nome_Município", "UF", "Nome_UF"]
MOBILE_FIELDS = {"servico": "Telefonia Móvel", "tipo": "Indicador IQS"}
START_TIME = datetime(2026, 8, 1)


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = pa.schema(
        (column, _TYPE_BY_COLUMN.get(column, pa.string())) for column in COLUMNS[name]
    )
    return pa.Table.from_pylist(list(rows), schema)


def cast_field(column: str, text: str | None) -> int | float | str | None:
    """Cast a decoded field to its column's type."""
    dtype = _TYPE_BY_COLUMN.get(column)
    if text is None or dtype is None:
        return text
    return float(text.replace(",", ".")) if dtype == pa.float64() else int(text)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet and return the directory. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def records(columns: str, rows: Iterable[Sequence], **constants) -> list[dict]:
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def with_bad_checksum(content: bytes, member: str) -> bytes:
    """Return a copy of the archive with an incorrect CRC for the given member."""
    checksum = zipfile.ZipFile(io.BytesIO(content)).getinfo(member).CRC
    return content.replace(
        checksum.to_bytes(4, "little"), (checksum ^ 1).to_bytes(4, "little")
    )


def make_csv_text(rows: Iterable[Sequence], line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def make_sheet_row(cells: Iterable, repeats: int = 1) -> str:
    """Build ODS row XML from numbers, strings and None. Strings starting with `<table` are used as raw cell XML."""

    def render_cell(value) -> str:
        if value is None:
            return "<table:table-cell/>"
        if isinstance(value, str):
            text_cell = f'<table:table-cell office:value-type="string"><text:p>{escape(value)}</text:p></table:table-cell>'
            return value if value.startswith("<table") else text_cell
        display_text = f"{value:,}".replace(",", ".")
        value_attrs = f'office:value-type="float" office:value="{value}"'
        return f"<table:table-cell {value_attrs}><text:p>{display_text}</text:p></table:table-cell>"

    padding = '<table:table-cell table:number-columns-repeated="16000"/>'
    content = "".join(map(render_cell, cells)) + padding
    return f'<table:table-row table:number-rows-repeated="{repeats}">{content}</table:table-row>'


def make_workbook(rows: Iterable[str]) -> bytes:
    """Build an ODS workbook with six preamble rows, the given rows, a million empty rows and a second sheet."""
    namespaces = " ".join(
        f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
        for name in ("office", "table", "text")
    )
    first_sheet = (
        make_sheet_row(["Municípios"])
        + make_sheet_row([], 5)
        + "".join(rows)
        + make_sheet_row([], 1_000_000)
    )
    sheets = f"<table:table>{first_sheet}</table:table><table:table>{make_sheet_row(['nota'], 9)}</table:table>"
    body = (
        f"<office:body><office:spreadsheet>{sheets}</office:spreadsheet></office:body>"
    )
    return make_zip(
        {
            "content.xml": f"<office:document-content {namespaces}>{body}</office:document-content>"
        }
    )


def archive(
    archive_id: int,
    source: specs.Source,
    data: str | bytes,
    file_name: str | None = None,
) -> dict:
    """Build a source archive row whose data member holds `data`, between two members the reader must skip."""
    member = (
        source.member if source.is_workbook else f"dados/x{source.member.swapcase()}"
    )
    return {
        "archive_id": archive_id,
        "source_name": source.name,
        "file_name": file_name or f"{archive_id}.zip",
        "landed_at": START_TIME + timedelta(hours=archive_id // 2),
        "content": make_zip(
            {"old.csv.txt": "decoy", member: data, "campos.csv": "a;b\n1;2;3\n"}
        ),
    }


def make_stations_archive(
    archive_id: int, *station_numbers, file_name: str | None = None, code="3550308"
) -> dict:
    rows = [
        STATION_HEADER,
        *([code, "Alfa", number, "4G"] for number in station_numbers),
    ]
    return archive(archive_id, specs.STATIONS, make_csv_text(rows), file_name)


def make_indicators_archive(archive_id: int, month: int, carrier: str = "Alfa") -> dict:
    row = [
        2024,
        month,
        3550308,
        carrier,
        "SP",
        "São Paulo",
        *MOBILE_FIELDS.values(),
        "IND4",
        "80,5",
        200,
        9,
    ]
    return archive(archive_id, specs.INDICATORS, make_csv_text([INDICATOR_HEADER, row]))


def make_valid_archives() -> list[dict]:
    municipalities = make_workbook(
        [
            make_sheet_row(MUNICIPALITY_HEADER),
            make_sheet_row([3550308, "São Paulo", 35, "São Paulo"]),
        ]
    )
    area_codes = make_csv_text([AREA_HEADER, [3550308, 11, "1/1/2020", "Sim"]])
    return [
        make_stations_archive(1, "a", "b"),
        make_indicators_archive(2, 7),
        archive(3, specs.AREA_CODES, area_codes),
        archive(4, specs.MUNICIPALITIES, municipalities),
    ]


def make_edge_case_archives() -> list[dict]:
    """Build archives covering the edge cases that must load, followed by one for each rejection reason."""
    stations_csv = make_csv_text(
        [
            STATION_HEADER,
            [3550308, " alfa ", "007", "4g"],
            [3550308, "#N/A", ",", "NÃO IDENTIFICADA"],
        ]
    )
    edge_case_csv = (
        '\N{ZERO WIDTH NO-BREAK SPACE}"Geração";geracao; NÚMERO ESTAÇÃO ;Código IBGE;Endereço;%;;Archive ID\n\n'
        '5G;x;1;3304557;"Rua ""A"";\r\nfundos";1;2;3\r\n\r\n'
        '3G;"";2;3304557;torre de 5" \\;"#N/A";1.5;-7\n'
        "2G;y\n"
        '"4"G;z;3;9999999;"aberto'
    )
    base_fields = [2024, 7, 3550308, "alfa", "SP", "São Paulo", *MOBILE_FIELDS.values()]
    indicator_rows = [
        INDICATOR_HEADER,
        [*base_fields, "IND4", "80,5", 109, "#N/A"],
        [*base_fields, "IND1", "NÃO IDENTIFICADA", "", ""],
    ]
    name_xml = '<text:s text:c="2"/>Rio <text:span>de</text:span> Janeiro<text:tab/>'
    whitespace_cell = (
        f"<table:table-cell><text:p>{name_xml}</text:p></table:table-cell>"
    )
    repeated_cell = '<table:table-cell table:number-columns-repeated="2" office:value-type="float" office:value="33.0"/>'
    municipalities = [
        make_sheet_row([*MUNICIPALITY_HEADER, None, "uf"]),
        make_sheet_row([3550308, "São Paulo", 35, "São Paulo"], repeats=2),
        make_sheet_row([], 3),
        make_sheet_row([3304557, whitespace_cell, repeated_cell]),
        make_sheet_row([1100205, "NA", None, 'a;"b"']),
        make_sheet_row([None] * 8 + ["beyond the header"]),
    ]
    corrupt_zip = bytearray(
        make_zip(
            {
                "a.csv": make_csv_text(
                    [STATION_HEADER] + [[n, n * n, n**3, "4G"] for n in range(500)]
                )
            }
        )
    )
    corrupt_zip[1000:1010] = bytes(10)
    return [
        archive(1, specs.STATIONS, stations_csv, "stations.zip"),
        archive(2, specs.STATIONS, edge_case_csv),
        archive(
            3,
            specs.STATIONS,
            stations_csv + stations_csv.splitlines()[1],
            "stations.zip",
        ),
        archive(4, specs.INDICATORS, make_csv_text(indicator_rows, "\n")),
        archive(5, specs.INDICATORS, ";".join(reversed(INDICATOR_HEADER))),
        archive(
            6,
            specs.AREA_CODES,
            make_csv_text(
                [
                    [*AREA_HEADER, "Obs"],
                    [3550308, 11, "1/2/2020", "Sim", "NULL"],
                    ["N/A", "n/a"],
                ]
            ),
        ),
        archive(7, specs.MUNICIPALITIES, make_workbook(municipalities)),
        archive(8, specs.STATIONS, stations_csv) | {"source_name": "Estacoes_SMP"},
        archive(9, specs.STATIONS, stations_csv) | {"content": b"not a zip"},
        archive(10, specs.STATIONS, stations_csv) | {"content": bytes(corrupt_zip)},
        archive(11, specs.INDICATORS, "")
        | {"content": make_zip({"folder/": "", "data.txt": "a"})},
        archive(12, specs.STATIONS, stations_csv.encode("latin-1")),
        archive(13, specs.STATIONS, stations_csv.encode() + "1;ç".encode("latin-1")),
        archive(14, specs.STATIONS, stations_csv + "1;2;3;4;\n", "stations.zip"),
        archive(15, specs.INDICATORS, "\r\n\n"),
        archive(16, specs.AREA_CODES, "Aviso\nnada\n"),
        archive(17, specs.AREA_CODES, "Aviso\nnada;mais\n"),
        archive(18, specs.AREA_CODES, make_csv_text([AREA_HEADER])),
        archive(
            19,
            specs.MUNICIPALITIES,
            make_workbook([make_sheet_row(MUNICIPALITY_HEADER[:3]), municipalities[1]]),
        ),
        archive(
            20,
            specs.MUNICIPALITIES,
            make_workbook([make_sheet_row([]), *municipalities]),
        ),
        archive(21, specs.MUNICIPALITIES, b"no workbook"),
        archive(22, specs.STATIONS, "") | {"content": b""},
    ]


def make_edge_case_downloads() -> list[dict]:
    """Build download records: valid, duplicate, empty, incomplete, and corrupt in a data or non-data member."""
    valid_zip = make_zip(
        {
            "readme.txt": "decoy",
            "data.csv": make_csv_text([STATION_HEADER, [3550308, "Alfa", 1, "4G"]]),
        }
    )
    corrupt_zips = (
        with_bad_checksum(valid_zip, member) for member in ("readme.txt", "data.csv")
    )
    contents = [valid_zip, valid_zip, b"", valid_zip[:60], *corrupt_zips]
    rows = [
        *((True, content) for content in contents),
        (False, valid_zip),
        (False, valid_zip[:60]),
    ]
    rows_with_ids = [(file_id, *row) for file_id, row in enumerate(rows)]
    return records(
        "file_id finished content", rows_with_ids, source_name=specs.STATIONS.name
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with nulls and invalid values, using low cardinality for duplicate keys and ties."""
    rng = random.Random(seed)

    def sample(
        common: Sequence, edge_cases: Sequence = (), edge_case_rate: float = 0.06
    ):
        return rng.choice(
            [None, *edge_cases] if rng.random() < edge_case_rate else common
        )

    codes = [3550308, 3550308, 3304557, 3518800, 4100103]
    names = ["São Paulo", "Rio", "Guarulhos", "Abatiá"]
    misspelt = [
        "SAO  PAULO",
        " Sã0 Paulo\xa0",
        "Guarulho",
        "Riio",
        "Roi",
        "-",
        "",
        "Abatia\t",
    ]

    def make_carrier():
        return sample(
            ["ALFA", " alfa\xa0", "Betá", "\N{EM SPACE}GAMA"],
            ["", " ", "ALFA\t", "Beta\N{COMBINING ACUTE ACCENT}"],
        )

    def make_date_string():
        common = [
            f"{rng.randint(1, 2):0{rng.randint(1, 2)}}/{rng.randint(1, 12)}/{rng.randint(2023, 2026)}"
        ]
        return sample(
            common,
            ["31/02/2021", "2020-03-15", " 29/02/2024 ", "", "00/00/0000", "1/7/2031"],
            0.15,
        )

    def make_licence(num_stations: int) -> dict:
        station_number = rng.randrange(num_stations)
        return {
            "codigo_ibge": sample([codes[station_number % 5]], [9999999, *codes], 0.15),
            "empresa_estacao": make_carrier(),
            "numero_estacao": sample(
                [str(station_number)], [f"00{station_number}", ""]
            ),
            "geracao": sample(
                ["2G", "3g", " 4G ", "4G", "5G\xa0"], ["", " ", "6G", "4G\t"], 0.15
            ),
            "freq_tx_mhz": sample(
                [700.0, 1800.0, 3500.0], [float("nan"), 0.0, -0.0, -5.0]
            ),
            "largura_mhz": sample([5.0, 20.0], [float("inf")]),
            "potencia_w": sample([20.0, 40.5, 100.0], [1e300]),
            "azimute": sample([0, 120, 240]),
            "latitude": sample(
                [-23.5 + station_number * 0.0003],
                [0.0, 23.5, -235000.0, float("nan"), 90.0],
            ),
            "longitude": sample(
                [-46.6 + station_number % 3 * 0.0002], [0.0, 46.6, -180.0]
            ),
            "data_licenciamento": make_date_string(),
            "endereco": sample(["Rua A", " Rua \N{GRINNING FACE}\n", "x" * 3000], [""]),
        }

    def make_indicator(years: Sequence[int], months: Sequence[int]) -> dict:
        dirty_results = [
            "1.234,5",
            "97d",
            "",
            "NaN",
            "Infinity",
            "-Infinity",
            "9,85e1",
            " 100 ",
            "\t5,\n",
            "1e999",
        ]
        dirty_counts = [
            "108.5",
            "108,5",
            "1e2",
            "99999999999",
            " 120 ",
            "-3",
            "n/d",
            "",
        ]
        return {
            "ano": sample(years, [24, 20240, 2_000_000_000], 0.02),
            "mes": sample(months, [0, 13, 123, -1], 0.02),
            "codigo_ibge": sample(codes, [9999999, 1]),
            "prestadora": make_carrier(),
            "uf": sample(["SP"], [" sp ", "RJ", ""]),
            "municipio": sample(names[:1], [*names, *misspelt], 0.3),
            "servico": sample(
                [MOBILE_FIELDS["servico"]], [" Telefonia Móvel", "Banda Larga"], 0.02
            ),
            "tipo": sample([MOBILE_FIELDS["tipo"]], ["indicador iqs"], 0.02),
            "indicador": sample(
                [f"IND{n}" for n in range(1, 9)], ["ind4 ", "IND9", ""]
            ),
            "resultado": sample(
                [f"{rng.randint(80, 99)},{rng.choice(['5', '50', '25'])}"],
                ["7", *dirty_results],
            ),
            "numero_de_medidas": sample(
                ["108", "109", "500", "2000"], dirty_counts, 0.2
            ),
            "numero_de_coletores": sample(["3", "12"], dirty_counts, 0.2),
        }

    def make_update(update_id: int) -> dict:
        published_at = START_TIME + timedelta(
            minutes=10 * rng.randrange(400), microseconds=rng.choice([0, 0, 1])
        )
        delay = timedelta(
            minutes=rng.choice([-5, 1, 60, 5000]), microseconds=rng.choice([0, 1])
        )
        metadata = {
            "update_id": update_id,
            "published_at": published_at,
            "received_at": published_at + delay,
        }
        return metadata | make_indicator([2024, 2025, 2026], [1, 12])

    def make_change(change_id: int) -> dict:
        published_at = START_TIME + timedelta(days=rng.randrange(4))
        return {
            "change_id": change_id,
            "published_at": published_at,
            "received_at": published_at + timedelta(days=rng.randrange(9)),
            "source_name": sample(
                ["ibge_municipios", "areas_locais"], ["Areas_Locais"], 0.2
            ),
            "codigo_ibge": sample([*codes, 9999999, 1]),
            "removed": sample([False, False, False, True], edge_case_rate=0.2),
            "nome_municipio": sample(names, [" Rio\xa0"], 0.3),
            "cod_uf": sample([33, 35]),
            "uf": sample(["São Paulo", " Rio"]),
            "cn": sample([11, 12], edge_case_rate=0.2),
        }

    def sample_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows * 2, len(rows) * 2)[: len(rows) * 3 // 2]

    municipalities = [
        (3550308, " São Paulo\xa0", 35, "São Paulo"),
        (3550308, "São Paulo", 35, "São Paulo "),
        (3304557, "Rio", 33, "Rio"),
        (3304557, "RIO", 35, None),
        (3518800, "Guarulhos", 35, "São Paulo"),
        (4100103, None, None, "Paraná"),
        (None, "Nenhum", 1, "Nenhum"),
        (None, None, None, None),
        (5300108, "Guarulhas", 53, ""),
        (5300109, "Guarulhós", 53, ""),
    ]
    area_codes = [
        {
            "co_municipio_ibge": sample([*codes[:4], 5300108, 5300109], [9999999]),
            "uf_cn": sample(["SP", " sp"], ["RJ", ""], 0.2),
            "cn": sample([11, 11, 12, 21], edge_case_rate=0.15),
            "dt_inicio_vigencia_cn": make_date_string(),
            "dt_fim_vigencia_cn": make_date_string(),
            "vigente": sample(["Sim", " sim\xa0", "Não"], ["SIM\t", ""], 0.2),
        }
        for _ in range(60)
    ]
    editions = [
        make_licence(150) | {"edition_date": date(2026, rng.choice([1, 2, 3, 5, 8]), 1)}
        for _ in range(500)
    ]
    unchanged_rows = [
        row | {"edition_date": date(2026, month, 1)}
        for row in editions[:150]
        for month in (2, 3, 5, 8)
    ]
    return {
        "estacoes_smp": sample_with_duplicates([make_licence(120) for _ in range(900)]),
        "indicadores_rqual": sample_with_duplicates(
            [make_indicator([2024, 2025], range(1, 13)) for _ in range(6000)]
        ),
        "ibge_municipios": records(
            " ".join(COLUMNS["ibge_municipios"]), municipalities
        ),
        "areas_locais": sample_with_duplicates(area_codes),
        "source_archives": make_edge_case_archives(),
        "indicator_updates": sample_with_duplicates(
            [make_update(update_id) for update_id in range(900)]
        ),
        "station_editions": [
            *editions,
            *unchanged_rows,
            {"edition_date": date(2026, 6, 1)},
        ],
        "dimension_changes": sample_with_duplicates(
            [make_change(change_id) for change_id in range(30)]
        ),
        "landed_files": make_edge_case_downloads(),
    }
