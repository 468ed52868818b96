"""Tests for ingesting landed files. All file contents, valid or malformed, are synthetic."""

from tallyrisk.operators.landed import build_schema_alerts
from tallyrisk.plans import ingest
from tallyrisk.schemas import TRANSACTION_COLUMNS
from tests.support import assert_same_rows, at, append_table_file, create_df, to_tuples

HEADER = ",".join(TRANSACTION_COLUMNS)
DAY = "2025-05-01T09:00:00"


def landed(file_id, content, file_name=None, dataset="transactions", when="2025-05-02"):
    return (file_id, file_name or f"file{file_id}.csv", dataset, at(when), content)


def test_schema_alerts_report_each_file_error_type(spark):
    all_columns = sorted(TRANSACTION_COLUMNS)
    files = [
        landed(1, f'\ufeff\r\n{HEADER}\r\n\r\nT1,A,{DAY},"N/A",debit,"a,\r\nb"\r\n'),
        landed(2, f'{HEADER},note\nT1,A,soon,1,x,y,z\nT1,A,{DAY},1\n""\nT1,A,,1e3,,,'),
        landed(3, f"{HEADER},amount\nT1,A,soon,1,x,y,1"),
        landed(4, HEADER.replace("customer_id", "Customer_ID")),
        landed(5, f'{HEADER}\nT1,A,{DAY},1,credit,"cut'),
        landed(6, None),
        landed(
            7,
            "defaulted_within_90d,amount,customer_id\nyes,1,A\n2,x,B",
            dataset="labels",
        ),
        landed(8, "b,a\n1,2", dataset="rates"),
    ]
    assert sorted(
        to_tuples(build_schema_alerts(create_df(spark, "landed_files", files)))
    ) == [
        (1, [], [], True, 1, 0, 0, False),
        (2, [], ["note"], True, 4, 2, 1, True),
        (3, [], [], False, 1, 0, 0, True),
        (4, ["customer_id"], ["Customer_ID"], False, 0, 0, 0, True),
        (5, all_columns, [], False, 0, 0, 0, True),
        (6, all_columns, [], False, 0, 0, 0, True),
        (7, [], ["amount"], True, 2, 0, 1, True),
        (8, [], ["a", "b"], False, 1, 0, 0, True),
    ]


def test_ingest_is_idempotent_and_redelivered_file_replaces_its_rows(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    first_batch = [
        landed(
            1,
            f'{HEADER}\nT1,A,{DAY},1,credit," a ""b"" \\"\nshort\nT2,A,,2,,NULL',
            "a.csv",
        ),
        landed(
            2,
            f"{HEADER}\nT3,A,{DAY},lots,credit,x\nT4,A,2025-04-01T00:00:00,4,credit,x",
            "b.csv",
        ),
    ]
    landed_path = append_table_file(tmp_path, "landed_files", first_batch)
    ingest.ingest(spark, landed_path, "transactions", output_dir)
    store = ingest.ingest(spark, landed_path, "transactions", output_dir)
    assert_same_rows(
        store.read("transactions").select(
            "file_id", "record_no", "amount", "description"
        ),
        [(1, 1, 1.0, ' a "b" \\'), (1, 3, 2.0, None), (2, 2, 4.0, "x")],
    )
    assert_same_rows(
        store.read("rejected_records").drop("record"),
        [(1, 2, "ragged"), (2, 1, "mistyped")],
    )

    second_batch = [
        landed(3, f"{HEADER}\nT5,A,{DAY},5,credit,x", "a.csv", when="2025-05-03"),
        landed(4, f"{HEADER}\nT6,A,{DAY},6,credit,x", "b.csv", when="2025-05-01"),
        landed(5, "nonsense", "b.csv", when="2025-05-09"),
    ]
    store = ingest.ingest(
        spark,
        append_table_file(tmp_path, "landed_files", second_batch),
        "transactions",
        output_dir,
    )
    assert_same_rows(
        store.read("transactions").select("transaction_id"), [("T4",), ("T5",)]
    )
    rejected_df = store.read("rejected_files").select("file_id", "reason", "content")
    assert to_tuples(rejected_df) == [(5, "missing_columns", "nonsense")]


def test_ingest_loads_only_valid_labels(spark, tmp_path):
    content = "customer_id,defaulted_within_90d\nA,1.0\nA,0\nNA,1\nB,2\nB,\nB,yes\nB"
    landed_path = append_table_file(
        tmp_path, "landed_files", [landed(1, content, "l.csv", "labels")]
    )
    store = ingest.ingest(spark, landed_path, "labels", str(tmp_path / "out"))
    assert_same_rows(store.read("labels"), [(1, 1, "A", 1), (1, 2, "A", 0)])
    reasons = [row[2] for row in sorted(to_tuples(store.read("rejected_records")))]
    assert reasons == ["no_customer", "bad_label", "bad_label", "mistyped", "ragged"]

    redelivered = landed(2, "customer_id,defaulted_within_90d\nC,1", "l.csv", "labels")
    store = ingest.ingest(
        spark,
        append_table_file(tmp_path, "landed_files", [redelivered]),
        "labels",
        store.root,
    )
    assert to_tuples(store.read("labels")) == [(2, 1, "C", 1)]


def test_schema_evolution_adds_columns_without_rewriting_existing_files(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    record = f"T1,A,{DAY},1,credit,x"
    landed_path = append_table_file(
        tmp_path, "landed_files", [landed(1, f"{HEADER}\n{record}")]
    )
    existing_files = (
        ingest.evolve(spark, landed_path, output_dir).read("records").inputFiles()
    )
    evolved_batch = [
        landed(
            2,
            f'note,Note,{HEADER},"a.`b",write\nn/a,N,{record},1,w\nshort',
            when="2025-05-04",
        ),
        landed(3, f"{HEADER},note,", when="2025-05-03"),
    ]
    store = ingest.evolve(
        spark, append_table_file(tmp_path, "landed_files", evolved_batch), output_dir
    )

    assert set(existing_files) < set(store.read("records").inputFiles())
    assert_same_rows(
        ingest.compute_column_completeness(store).filter(
            "is_new OR column_name = 'amount'"
        ),
        [
            ("amount", False, at("2025-05-02"), 3, 2, 0),
            ("note", True, at("2025-05-03"), 2, 0, 2),
            ("Note", True, at("2025-05-04"), 1, 1, 1),
            ("a.`b", True, at("2025-05-04"), 1, 1, 1),
            ("write", True, at("2025-05-04"), 1, 1, 1),
            ("", True, at("2025-05-03"), 1, 0, 2),
        ],
    )


def test_very_wide_file_loads_alongside_regular_files(spark, tmp_path):
    extra_columns = [f"x{n}" for n in range(2500)]
    record = f"T1,A,{DAY},1,credit,x"
    wide_csv = f"{HEADER},{','.join(extra_columns)}\n{record},{','.join(extra_columns[:-1])},N/A"
    regular_files = [landed(n, f"{HEADER},zone\n{record},z") for n in (2, 3)]
    landed_path = append_table_file(
        tmp_path, "landed_files", [landed(1, wide_csv), *regular_files]
    )
    store = ingest.evolve(spark, landed_path, str(tmp_path / "out"))

    filled_counts = dict(
        ingest.compute_column_completeness(store)
        .select("column_name", "filled_rows")
        .collect()
    )
    expected = dict.fromkeys(TRANSACTION_COLUMNS, 3) | dict.fromkeys(extra_columns, 1)
    assert filled_counts == expected | {"zone": 2, "x2499": 0}
    cells_df = store.read("records").selectExpr("zone", f"{ingest.OTHER_CELLS}['x999']")
    assert_same_rows(cells_df, [("z", None), ("z", None), (None, "x999")])
