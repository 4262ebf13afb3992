"""A small test dataset with edge-case rows. All IDs, values and malformed files are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offercast import schemas as s

NAN = float("nan")
MAX_BIGINT = 2**63 - 1

_PAYMENTS_HEADER = "nit_enmascarado,num_oblig_enmascarado,fecha_corte,pago_total"
_SNAPSHOTS_HEADER = ",".join(s.content_schema(s.SNAPSHOTS))
_SNAPSHOT_ATTRIBUTES_CSV = "F,40,CASADO,,1,0,2500000,30000000,0,MEDIO,LITORAL,650001,1"
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "None",
    'a "b", c',
    "x\r\ny",
    "x\ny",
    "x\ry",
    "#",
    "\\",
    "\U0001f600",
    "～",
]


def _make_snapshot_row(
    customer_id, year, month, day, text="F", age=40.0, financials=(2.5e6, 3e7)
):
    income, assets = financials
    attributes = (
        text,
        age,
        text,
        text,
        NAN,
        -0.0,
        income,
        assets,
        None,
        text,
        text,
        650001.0,
        1.0,
    )
    return (customer_id, year, month, day, *attributes)


def _make_snapshot_file(*snapshot_keys):
    return s.SNAPSHOTS, "\n".join(
        [
            _SNAPSHOTS_HEADER,
            *[f"{key},{_SNAPSHOT_ATTRIBUTES_CSV}" for key in snapshot_keys],
        ]
    )


_EDGE_CASE_ROWS = {
    s.TARGETS: [
        *[(n, n, n, 202401) for n in range(1, 20)],
        *[(1, 7, 1, 202401)] * 30,
        (-5, -MAX_BIGINT - 1, MAX_BIGINT, 0),
    ],
    s.SNAPSHOTS: [
        *[
            _make_snapshot_row(n, 2023, 3, 1, text)
            for n, text in enumerate(_EDGE_CASE_TEXTS, start=1)
        ],
        *[_make_snapshot_row(1, 2023, 3, 1, "later line")] * 30,
        _make_snapshot_row(2, 2023, 2, 29, None, NAN, (NAN, -1.0)),
        _make_snapshot_row(3, 2022, 250, 1),
        _make_snapshot_row(13, 2023, 13, 123, age=90.0),
        _make_snapshot_row(14, 0, 0, 0, age=17.999),
        _make_snapshot_row(15, MAX_BIGINT, 1, 1),
        _make_snapshot_row(None, 2024, 2, 29),
    ],
    s.SCORES: [
        *[(n, n, 202307 + n % 6, 0.5, -1.0, NAN) for n in range(1, 19)],
        *[(1, 1, 202305 + n % 3, n / 100, 0.0, -0.0) for n in range(60)],
        *[
            (2, 2, month, 0.29, 1.0, 1.5)
            for month in (202212, 202301, 202313, None, -202305)
        ],
        (3, 3, 202307, 0.9, 0.1, 0.1),
        (3, 3, 202307, NAN, None, None),
        (None, None, 202307, 0.9, 0.1, 0.1),
        (-5, MAX_BIGINT, 202312, 1.0, -0.999, 0.0),
    ],
    s.PAYMENTS: [
        *[(n, n, 20230599 + n % 8 * 100, float(n - 3)) for n in range(2, 20)],
        *[(1, 1, 20231228 - n, 0.1 * n) for n in range(60)],
        *[
            (2, 2, day, -0.0)
            for day in (20221231, 20230229, 20231300, -20230501, MAX_BIGINT, None)
        ],
        (2, None, 20230601, NAN),
        (-5, MAX_BIGINT, 20230500, 1e-300),
    ],
    s.LABELLED: [
        *[
            (n, n + 1, n, 202308 + n % 5, n % 2, text, text)
            for n, text in enumerate(_EDGE_CASE_TEXTS, 1)
        ],
        *[(1, 1, 1, 202308, n % 3, "VENTA DIGITAL", "D") for n in range(30)],
        *[
            (2, 2, 2, month, 1, None, None)
            for month in (202313, 202401, 202402, MAX_BIGINT)
        ]
        * 2,
        (3, 1, 3, 202308, 0, "Titularizada", "03"),
        (3, 1, 3, 202308, None, None, None),
    ],
    s.DELIVERED_FILES: [
        (
            s.PAYMENTS,
            f'{_PAYMENTS_HEADER}\r\n1,1,20230601,5\r\n\r\n"2","2","20231201","1e3"\n1,1,2,3\r',
        ),
        (
            s.PAYMENTS,
            f'{_PAYMENTS_HEADER}\n1,1,"2"3,4\n1,1,2",4\n"1,1,2,4\n1,1,2\n1,1,2,3,\n \n,,,\n',
        ),
        (s.PAYMENTS, f"{_PAYMENTS_HEADER}\n+1,001,20230701,.5\n1,1,2,1e999\n1,1,2, 1"),
        (s.PAYMENTS, f"{_PAYMENTS_HEADER}\n1,1,2.0,1\n1,1,2,1d"),
        (
            s.PAYMENTS,
            f"{_PAYMENTS_HEADER}\n{MAX_BIGINT},{-MAX_BIGINT - 1},NA,5.\n{MAX_BIGINT + 1},1,2,3\n1,1,2,-",
        ),
        (
            s.PAYMENTS,
            f'"pago_total",{_PAYMENTS_HEADER},NA\n7,19,19,20230801,x,"a,""b"""\n',
        ),
        (s.PAYMENTS, f'{_PAYMENTS_HEADER},"\n1,1,2,3,4\n'),
        (s.PAYMENTS, f"\n{_PAYMENTS_HEADER}\n1,1,2,3\n"),
        (s.PAYMENTS, f"{_PAYMENTS_HEADER}\r\n"),
        (s.PAYMENTS, ""),
        ("Payment_History", "a,b,,d\n1,2,NA,x\n3,,null,1\n"),
        _make_snapshot_file("1,2023,3,1", "2,2023,3,2", ",2024,1,1"),
        _make_snapshot_file("2,2023,3,2", "4,2024,,1", "16,1,1,1"),
        (
            s.LABELLED,
            ",".join(s.content_schema(s.LABELLED))
            + "\n17,,17,1,1,A,3\n17,1,17,1,,B,03",
        ),
    ],
}


def write_edge_case_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy each table from `source_dir`, appending the edge-case rows and reversing row order."""
    for name, schema in s.TABLE_SCHEMAS.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = _EDGE_CASE_ROWS.get(name, [])
        if next(iter(schema)) in (s.LINE_NO, s.FILE):
            rows = [(10**12 * n, *row) for n, row in enumerate(rows, start=1)]
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table])[::-1],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
