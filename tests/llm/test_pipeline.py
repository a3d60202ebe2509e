from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from ringworthy.llm.__main__ import main
from tests.llm.corpus import generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM_TEXT = generate_text("item", 40)


def write_tables(spark, data_dir: Path, texts: list[tuple]) -> list[str]:
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 9 else "en",
            ["a", "b", None][(doc_id or 0) % 3],
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM_TEXT), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return docs_df.columns


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage = "\n".join(generate_text(("line", n), 20) for n in range(3))
    long_line = generate_text("long", 50_000)
    texts = [
        (1, None),
        (2, ""),
        (3, "404 --- 500"),
        (4, f"{generate_text(4, 50)}\n{passage}"),
        (5, f"{passage}\n{generate_text(5, 50)}"),
        (6, passage),
        (7, long_line),
        (7, long_line),
        (8, f"{long_line.upper()} more"),
        (9, f"{generate_text(9, 50)} {BENCHMARK_ITEM_TEXT}"),
        (None, generate_text("no id", 50)),
        *((n, generate_text(n, 2000)) for n in range(10, 100)),
    ]
    columns = write_tables(spark, tmp_path, texts)
    mixed_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "run")
    ).collect()

    remaining_ids = Counter(doc_id for doc_id, _ in texts)
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [(1, 2, 3), (6,), (7, 8), (9,)]
    ):
        stage_output = pq.read_table(tmp_path / "run" / stage_name)
        remaining_ids -= Counter(dropped_ids)
        assert (
            stage_output.column_names == columns
            and Counter(stage_output["doc_id"].to_pylist()) == remaining_ids
        )
    retained_docs = {row["doc_id"]: row for row in stage_output.to_pylist()}
    assert (retained_docs[5]["text"], retained_docs[5]["n_chars"]) == (
        generate_text(5, 50),
        len(generate_text(5, 50)),
    )

    copies_by_doc = Counter(row.doc_id for row in mixed_rows)
    assert copies_by_doc.keys() <= retained_docs.keys() and set(
        copies_by_doc.values()
    ) == {1, 2}
    total_words = sum(len(row["text"].split()) for row in retained_docs.values())
    assert (
        abs(sum(len(row.text.split()) for row in mixed_rows) - 1.5 * total_words)
        < 28_000
    )


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_runs_query(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")])
    assert (
        main(
            [
                "repeated_lines",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    output_table = pq.read_table(tmp_path / "out" / "repeated_lines")
    assert sorted(output_table["text"].to_pylist()) == ["a\nb\nc", "d"]
    assert main(["secrets", "--data", str(tmp_path / "absent")]) == 1
