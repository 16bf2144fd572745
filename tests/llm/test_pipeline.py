"""End-to-end tests for the corpus pipeline and empty-input tests for every query."""

import pytest
from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from creditmart.llm import pieces, queries
from creditmart.llm.chat import format_chats
from creditmart.llm.scratch import materialize
from tests.llm.corpus import (
    make_benchmark,
    make_documents,
    make_labels,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import column


def write_tables(output_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tiny_dir, tmp_path_factory):
    table_names = ("documents", "labels", "benchmark", "conversations")
    tables = {
        name: queries.read_table(spark, tiny_dir, name).filter("false")
        for name in table_names
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    footer = "about us\ncontact\nimprint"
    benchmark_item = generate_text("item", 20)
    texts = {n: generate_text(n, 100).replace(" ", "\n", 2) for n in range(150)}
    texts |= {
        n: generate_text(n, 100).replace(" ", "%%% ") for n in range(200, 240)
    } | {240: None, 241: ""}
    texts |= {
        300: texts[0],
        301: f"{generate_text(301, 40)}\n{footer}",
        302: f"{generate_text(302, 40)}\n{footer}",
    }
    texts |= {
        n: f"{generate_text(n, 40)}\n{generate_text('footer', 60)}" for n in (303, 304)
    }
    texts |= {150: generate_text(150, 100), 401: f"{generate_text(150, 100)} and more"}
    texts |= {
        400: f"{texts[1]} and more",
        500: f"{generate_text(500, 40)} {benchmark_item.upper()}",
    }
    data_dir = write_tables(
        tmp_path,
        labels=make_labels(spark, "quality", [(n, int(n < 200)) for n in range(242)]),
        benchmark=make_benchmark(spark, [(1, benchmark_item)]),
    )
    docs = with_conflicting_columns(
        make_documents(spark, [*texts.items(), (2, texts[2])])
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES

    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        filter_stages, [range(200, 242), [300], [400, 401], [500]], strict=True
    ):
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids -= set(dropped_ids)
        assert (
            docs.dtypes == input_df.dtypes
            and set(column(docs, "doc_id")) == remaining_ids
        )

    expected = sorted(
        (n, generate_text(n, 40) if n in (302, 304) else texts[n])
        for n in remaining_ids
    )
    assert sorted(pieces.decode(encode(spark, docs, data_dir)).collect()) == expected
    assert docs.filter("n_chars != length(text)").count() == 0


def test_line_dedup_drops_near_duplicate_fragments_and_keeps_short_unique_texts(spark):
    article = "\n".join(generate_text(n, 60) for n in range(3))
    footer = generate_text("footer", 400)
    repeated_line = generate_text("refrain", 60)
    texts = [article, f"{article} and more", f"{generate_text(4, 150)}\n{footer}"]
    texts += [
        f"{generate_text(5, 20)}\n{footer}",
        "\n".join([repeated_line] * 10),
        (1, texts[1]),
    ]
    deduped_df = corpus_pipeline.deduplicate_lines(
        spark, with_conflicting_columns(make_documents(spark, texts)), ""
    )
    expected = [
        (0, article),
        (2, texts[2]),
        (3, generate_text(5, 20)),
        (4, repeated_line),
    ]
    assert sorted(deduped_df.select("doc_id", "text").collect()) == expected


def test_pipeline_handles_invalid_utf8(spark, tmp_path):
    # Deliberately corrupt the text with an invalid UTF-8 byte.
    invalid_text = concat("text", unhex(lit("FF")).cast("string"))
    data_dir = write_tables(
        tmp_path,
        documents=make_documents(spark, [generate_text(0, 30)]).withColumn(
            "text", invalid_text
        ),
        labels=make_labels(spark, "quality", []),
        benchmark=make_benchmark(spark, [(1, generate_text(1, 10))]),
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert pieces.decode(encoded_df).collect() == [(0, f"{generate_text(0, 30)}\ufffd")]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.piece_digests,
        queries.benchmark_contamination,
        queries.near_duplicate_classes,
        queries.deduplicated_lines,
        queries.secret_findings,
        queries.license_findings,
        queries.personal_data_findings,
    ],
)
def test_query_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_format_chats_returns_no_windows_for_empty_input(spark, empty_dir):
    assert (
        format_chats(queries.read_table(spark, empty_dir, "conversations")).collect()
        == []
    )
