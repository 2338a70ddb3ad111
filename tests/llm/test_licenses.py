import re

import pytest

from keymend.llm.license_templates import NOTICES, Template
from keymend.llm.licenses import scan_licenses
from keymend.llm.queries import license_mentions
from tests.llm.support import DEFINITIONS, VERY_LONG_TEXT, create_documents_df
from tests.support import assert_matches_sql, row_multiset, get_query_plan

# Synthetic 30-word license text.
WORDS = [f"clause{i}" for i in range(30)]


def spans(spark, texts, *scan_args):
    rows = sorted(
        scan_licenses(
            create_documents_df(spark, enumerate(texts)), *scan_args
        ).collect()
    )
    return [
        [
            (s.label, s.first_word, s.last_word, round(s.similarity, 3))
            for s in row.spans
        ]
        for row in rows
    ]


def assert_family_names_match_sql(spark, data_dir):
    result_df = license_mentions(spark, str(data_dir))
    assert_matches_sql(
        result_df.drop("labels", "score"), DEFINITIONS["license_family_names"], data_dir
    )
    return result_df


def test_query_matches_reference_sql_in_one_scan_without_python_udfs(spark, data_root):
    plan = get_query_plan(assert_family_names_match_sql(spark, data_root / "sf0.01"))
    assert plan.count("FileScan") == 1 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan
    )


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    texts = [None, "", "...", "cc", "CC BY", "cc by cc_by; cc cc by-nc", "MİT License"]
    texts += ["submit license", "émit license"]
    texts += [
        "gnu general public",
        "general public license",
        "mit\nlicense",
        f"{VERY_LONG_TEXT} GNU General Public License",
    ]
    create_documents_df(spark, enumerate(texts)).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    result_df = assert_family_names_match_sql(spark, tmp_path)
    assert result_df.where("doc_id = 5").select(
        "n_base", "labels", "score"
    ).first() == (3, "cc-by,cc-by-nc", 1.0)


def test_matches_edited_text_by_merging_neighbouring_diagonals(spark):
    texts = [
        ["x", *WORDS[:10], "new", "words", *WORDS[10:20], *WORDS[21:], "x"],
        [*WORDS[:14], "changed", *WORDS[15:]],
        WORDS + WORDS,
        WORDS[:12],
        [*WORDS[:15], *["far"] * 20, *WORDS[15:]],
        [*WORDS[:3], *["other"] * 24, *WORDS[27:]],
    ]
    assert spans(spark, map(" ".join, texts), [Template("own", " ".join(WORDS))]) == [
        [("own", 1, 31, round(1 - 3 / 31, 3))],
        [("own", 0, 29, round(1 - 1 / 30, 3))],
        [("own", 0, 29, 1.0), ("own", 30, 59, 1.0)],
        [],
        [],
        [],
    ]


def test_single_edit_length_is_limited_only_by_similarity_threshold(spark):
    texts = [[*WORDS[:15], *["new"] * n, *WORDS[15:]] for n in (5, 12, 13)]
    texts += [WORDS[:11] + WORDS[19:], texts[0] * 2]
    # Nearby license fragments must not change the label or span boundaries of a full match.
    texts += [
        [*WORDS[:3], *["x"] * 8, *WORDS, *["x"] * 8, *WORDS[27:]],
        [*WORDS, *["x"] * 5, *WORDS[27:]],
    ]
    assert spans(spark, map(" ".join, texts), [Template("own", " ".join(WORDS))]) == [
        [("own", 0, 34, round(30 / 35, 3))],
        [("own", 0, 41, round(30 / 42, 3))],
        [],
        [("own", 0, 21, round(22 / 30, 3))],
        [("own", 0, 34, round(30 / 35, 3)), ("own", 35, 69, round(30 / 35, 3))],
        [("own", 11, 40, 1.0)],
        [("own", 0, 29, 1.0)],
    ]


def test_detects_every_notice_with_one_inserted_word(spark):
    edited_texts = [
        " ".join([*(words := notice.text.split())[:5], "really", *words[5:]])
        for notice in NOTICES
    ]
    for notice, matches in zip(NOTICES, spans(spark, edited_texts), strict=True):
        assert [label for label, *_, similarity in matches if similarity < 1] == [
            notice.label
        ]


def test_duplicate_and_null_ids(spark):
    rows = [
        (1, "MIT license"),
        (1, "MIT license"),
        (1, "no license"),
        (None, "see CC BY"),
        (None, None),
    ]
    result_df = scan_licenses(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "n_words", "array_join(spans.label, ',')"
    )
    assert row_multiset(result_df) == row_multiset(
        [(1, 2, ""), (1, 2, "mit"), (None, 0, ""), (None, 3, "cc-by")]
    )


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    for text in ("", "...", "word " * 300_000):
        with pytest.raises(ValueError, match="template"):
            scan_licenses(create_documents_df(spark, []), [Template("own", text)])
