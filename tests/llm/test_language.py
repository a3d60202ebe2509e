from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringworthy.llm import queries
from ringworthy.llm.language.fusion import (
    FusionConfig,
    predict_language,
    filter_identified_documents,
    extract_page_evidence,
)
from ringworthy.llm.language.profiles import (
    LanguageProfiles,
    fit_profiles,
    compute_log_likelihoods,
)
from tests.llm.corpus import SYLLABLES, sort_rows, generate_text, table

LANGUAGE_EVIDENCE_SCHEMA = "doc_id long, text string, declared string, host string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# A word that is equally frequent in all synthetic languages.
LANGUAGE_NEUTRAL_WORD = "taxi"


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    texts = {
        code: generate_text(code, 3000, code).encode()[:12_000] for code in SYLLABLES
    }
    rows = [
        (
            1,
            text.decode(errors="ignore") + f" {LANGUAGE_NEUTRAL_WORD}" * 100,
            f"{code.upper()}-x",
            None,
        )
        for code, text in texts.items()
    ]
    invalid_rows = [(2, None, "it", None), (3, "x", None, None)]
    return fit_profiles(table(spark, rows + invalid_rows, DOCUMENT_SCHEMA))


def test_extracts_text_declared_language_and_host(spark):
    pages = [
        (
            1,
            "HTTPS://u:p@www.Shop.example.DE:80/a",
            "<html class=x LANG='de-AT'><b>a</b>&amp;b",
        ),
        (
            2,
            "example.fr./x",
            '<meta content="fr" http-equiv="Content-Language">1 < 2<!-- c',
        ),
        (3, "//a.org?q", '<html><script>x = "</p>"</script><style>p{}</style>d<a href'),
        (4, None, None),
    ]
    actual = extract_page_evidence(
        table(spark, pages, "page_id long, url string, html string")
    ).collect()
    assert [
        (row.text and row.text.split(), row.declared, row.host)
        for row in sorted(actual)
    ] == [
        (["a", "b"], "de-AT", "shop.example.de"),
        (["1", "<", "2"], "fr", "example.fr"),
        (["d"], None, "a.org"),
        (None, None, None),
    ]


def test_metadata_resolves_ambiguous_text_and_long_text_overrides_metadata(
    spark, profiles
):
    hosts = {"de": "a.one.com", "fr": "b.two.com", "en": "c.three.com"}
    rows = [
        (99, generate_text(n, 40, code), None, host)
        for code, host in hosts.items()
        for n in range(30)
    ]
    rows += [
        (1, LANGUAGE_NEUTRAL_WORD, "FR_ca", "new.org"),
        (2, LANGUAGE_NEUTRAL_WORD, None, "new.de"),
        (3, LANGUAGE_NEUTRAL_WORD, None, "b.two.com"),
        (4, LANGUAGE_NEUTRAL_WORD, None, "unseen.one.com"),
        (5, generate_text(5, 60, "en"), "de", "other.de"),
        (6, LANGUAGE_NEUTRAL_WORD, "tlh", "nowhere.net"),
        (7, "слова на другом языке и другими буквами", "en", "c.three.com"),
    ]
    predictions = sorted(
        predict_language(table(spark, rows, LANGUAGE_EVIDENCE_SCHEMA), profiles)
        .filter("doc_id < 99")
        .collect()
    )
    assert [row.language for row in predictions[:5]] == ["fr", "de", "fr", "de", "en"]
    assert [row.accepted for row in predictions] == [True] * 5 + [False] * 2
    assert predictions[5].confidence < 0.5 and predictions[6].language == "und"


def test_posterior_matches_brute_force(spark, profiles):
    hosts = ["a.x.de", "b.x.de", "y.de", "a.z.com", "z.com"]
    codes = [*profiles.languages, "und"]
    texts = [generate_text(n, 1, codes[n % 3])[:3] for n in range(23)]
    rows = [
        (n, text, [None, "fr"][n % 2], hosts[n % 5]) for n, text in enumerate(texts)
    ]
    evidence_df = table(spark, rows, LANGUAGE_EVIDENCE_SCHEMA)
    likelihoods = sorted(
        compute_log_likelihoods(
            evidence_df.select("doc_id", "text"), profiles
        ).collect()
    )
    text_probs = np.exp([row.log_likelihoods for row in likelihoods])
    text_probs /= text_probs.sum(axis=1, keepdims=True)
    for prediction in predict_language(evidence_df, profiles).collect():
        doc_id, _, declared, host = rows[prediction.doc_id]
        domain_groups = [
            {
                n
                for n, *_, other_host in rows
                if other_host.split(".")[-depth:] == host.split(".")[-depth:]
            }
            for depth in (1, 2, 9)
        ]
        posterior = np.full(4, 0.25)
        for parent_group, child_group in zip(
            [set(range(23)), *domain_groups], [*domain_groups, {doc_id}]
        ):
            posterior = (
                text_probs[sorted(parent_group - child_group)].sum(axis=0)
                + 5 * posterior
            )
            posterior /= posterior.sum()
        posterior *= text_probs[doc_id] * [
            30 if code == declared else 1 for code in codes
        ]
        posterior *= [8 if host.endswith(f".{code}") else 1 for code in codes]
        assert prediction.language == codes[posterior.argmax()]
        assert prediction.confidence == pytest.approx(
            posterior.max() / posterior.sum(), abs=1e-5
        )


def test_handles_edge_case_rows(spark, profiles):
    valid_rows = [
        (None, generate_text(1, 30, "de"), None, None),
        *[(1, generate_text(2, 90_000), "??", "")] * 2,
    ]
    invalid_rows = [
        (1, None, "en", "s"),
        (2, "", "en", "s"),
        (None, "12 %", None, None),
    ]
    docs_df = table(
        spark,
        [*valid_rows, *invalid_rows, (3, generate_text(3, 30, "fr"), "fr", "s")],
        DOCUMENT_SCHEMA,
    )
    filtered_df = filter_identified_documents(
        docs_df, profiles, FusionConfig(wanted=("de", "en"))
    )
    assert (
        profiles.languages == ("de", "en", "fr")
        and filtered_df.columns == docs_df.columns
    )
    assert sort_rows(row[:4] for row in filtered_df.collect()) == sort_rows(valid_rows)

    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    assert filter_identified_documents(empty_df, profiles).count() == 0
    assert filter_identified_documents(docs_df, fit_profiles(empty_df)).count() == 0


@pytest.mark.parametrize(
    "labels", [("eng", "deu_Latn", "FRA"), ("en", "ceb", "fil-PH")]
)
def test_fit_and_filter_support_three_letter_language_codes(spark, labels):
    valid_rows = [
        (n, generate_text(n, 60, language), label, None)
        for label, language in zip(labels, SYLLABLES)
        for n in range(10)
    ]
    docs_df = table(
        spark,
        [*valid_rows, (99, "слова на другом языке", "und", None)],
        DOCUMENT_SCHEMA,
    )
    fitted_profiles = fit_profiles(docs_df)
    filtered_rows = filter_identified_documents(docs_df, fitted_profiles).collect()
    assert len(filtered_rows) == len(valid_rows) and sort_rows(
        row[:4] for row in filtered_rows
    ) == sort_rows(valid_rows)
    assert fitted_profiles.languages == tuple(
        sorted(label[:3].lower() for label in labels)
    )


def test_profiles_store_only_observed_trigrams_per_language(spark):
    codes = tuple(map("".join, product("abcdefghij", repeat=3)))
    fitted_profiles = fit_profiles(
        table(spark, [(1, code, code, None) for code in codes], DOCUMENT_SCHEMA)
    )
    assert fitted_profiles.languages == codes
    assert sum(gains.nbytes for gains in fitted_profiles.gains) <= len(codes) * 3 * 6


def test_breaks_ties_by_first_language_code(spark, profiles):
    identical_profiles = LanguageProfiles(("aa", "bb"), profiles.gains[[1, 1]])
    prediction = predict_language(
        table(spark, [(1, generate_text(1, 50), None, None)], LANGUAGE_EVIDENCE_SCHEMA),
        identical_profiles,
    ).first()
    assert (prediction.language, prediction.confidence, prediction.accepted) == (
        "aa",
        0.5,
        False,
    )


def test_classifies_held_out_documents_from_text_alone(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    fitted_profiles = fit_profiles(docs_df.filter("doc_id < 500"), rows_per_language=40)
    null_metadata = dict.fromkeys(("declared", "host"), F.lit(None).cast("string"))
    predictions = predict_language(
        docs_df.filter("doc_id >= 500").withColumns(null_metadata),
        fitted_profiles,
        ["lang"],
    ).collect()
    assert (
        np.mean([row.accepted and row.language == row.lang for row in predictions])
        > 0.97
    )


def test_languages_query_covers_documents_and_pages(spark, sample_dir):
    predictions = queries.languages(spark, sample_dir).collect()
    for table_name, id_col in (("documents", "doc_id"), ("pages", "page_id")):
        table_rows = [row for row in predictions if row[id_col] is not None]
        assert (
            len(table_rows) == queries.read_table(spark, sample_dir, table_name).count()
        )
        assert (
            np.mean([row.language == row.declared_language for row in table_rows])
            > 0.95
        )
