"""Tests for language identification signals, individually and combined, on synthetic pages."""

import random
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from askveil.llm import web
from askveil.llm.language import identify_languages
from askveil.llm.language_profiles import learn_profiles
from askveil.llm.queries import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.tables import collect_dicts, make_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id string, url string, html string"
TEXTS_BY_LANGUAGE = {
    "de": "der Hund und die Katze schlafen heute nicht in dem kleinen Haus am Wald",
    "en": "the dog and the cat are not sleeping in the little house by the woods today",
    "fr": "le chien et le chat ne dorment pas dans la petite maison près de la forêt",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        *TEXTS_BY_LANGUAGE.items(),
        (None, "unlabelled"),
        ("", "unlabelled"),
        ("xx", None),
        ("xx", "12"),
    ]
    return learn_profiles(make_df(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module", params=["spark", "large_spark"])
def verdicts(request, profiles) -> dict[str, dict]:
    def make_site_pages(
        host: str, language: str, num_pages: int, html_prefix: str = ""
    ) -> list[tuple]:
        return [
            ("other", f"https://{host}/{n}", html_prefix + TEXTS_BY_LANGUAGE[language])
            for n in range(num_pages)
        ]

    rows = [
        *make_site_pages("www.busy.test", "en", 60),
        *make_site_pages("fr.busy.test", "fr", 12),
        *make_site_pages("www.haus.test", "de", 12),
        *(
            page
            for n in range(12)
            for page in make_site_pages(f"site{n}.example", "fr", 1)
        ),
        *make_site_pages("www.template.test", "de", 12, '<html lang="en">'),
        ("by host", "http://fr.busy.test/x", ""),
        ("by domain", "http://new.haus.test/x", None),
        ("by learned suffix", "http://new.example/x", "<p>12</p>"),
        ("by country", "http://example.de/x", ""),
        ("by declaration", None, "<html lang='FR-ca'></html>"),
        (
            "by text",
            "http://www.busy.test/x",
            f'<html lang="en">{TEXTS_BY_LANGUAGE["de"] * 20_000}',
        ),
        ("by crawl", "no address", '<html lang="zz">'),
        ("blind tag", None, '<html lang="en">'),
        *((None, text, text) for text in EDGE_CASE_TEXTS[:4]),
    ]
    pages = make_df(request.getfixturevalue(request.param), rows, PAGES_SCHEMA)
    predictions = collect_dicts(
        identify_languages(pages.withColumn("host", lit(1)), profiles)
    )
    assert len(predictions) == len(rows)
    assert all(1 / 3 <= row["confidence"] <= 1 for row in predictions)
    return {row["page_id"]: row for row in predictions}


def test_page_without_text_falls_back_to_most_specific_signal(verdicts):
    expected = {
        "by host": "fr",
        "by domain": "de",
        "by learned suffix": "fr",
        "by country": "de",
        "by declaration": "fr",
        "by crawl": "en",
    }
    assert {page_id: verdicts[page_id]["language"] for page_id in expected} == expected
    assert all(verdicts[page_id]["text_language"] is None for page_id in expected)


def test_posteriors_match_per_page_bayes_rule(spark, profiles):
    rng = random.Random(0)
    languages = profiles.languages
    words = " ".join(TEXTS_BY_LANGUAGE.values()).split()
    hosts = ["a.x.test", "b.x.test", "a.y.test", "a.z.fr"]
    texts = [" ".join(rng.sample(words, rng.randrange(3))) for _ in range(80)]
    pages = [(rng.choice(hosts), rng.choice([*languages, "", ""])) for _ in texts]
    text_likelihoods = np.exp(profiles.evidence(pa.array(texts)))
    votes = [
        row / row.sum() * bool(text)
        for row, text in zip(text_likelihoods, texts, strict=True)
    ]

    def sum_votes(host_suffix: str = "", declared: str | None = None) -> np.ndarray:
        mask = (
            host.endswith(host_suffix) and declared in (None, tag)
            for host, tag in pages
        )
        return sum(compress(votes, mask), np.zeros(3))

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(axis=0)

    tag_counts = np.array(
        [sum_votes(declared=language) for language in languages]
    ) + 5 * (0.9 * np.eye(3) + 0.1 / 3)
    tag_likelihoods = dict(zip(languages, normalize(tag_counts)))
    crawl_prior = normalize(1 + sum_votes())
    expected = []
    for (host, tag), likelihood, page_vote in zip(
        pages, text_likelihoods, votes, strict=True
    ):
        prior = (
            0.7 * np.eye(3)[languages.index("fr")] + 0.3 * crawl_prior
            if host[4:] == "fr"
            else crawl_prior
        )
        for parent_suffix, child_suffix in ((host[3:], host[1:]), (host[1:], host)):
            prior = normalize(
                sum_votes(parent_suffix) - sum_votes(child_suffix) + 5 * prior
            )
        prior = sum_votes(host) - page_vote + 5 * prior
        expected.append(normalize(likelihood * tag_likelihoods.get(tag, 1) * prior))

    rows = [
        (f"{n:02}", f"https://{host}/", f'<html lang="{tag}">{text}')
        for n, ((host, tag), text) in enumerate(zip(pages, texts, strict=True))
    ]
    result = identify_languages(make_df(spark, rows, PAGES_SCHEMA), profiles)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result.select("page_id", "language", "confidence")
        )
    ] == [
        (languages[posterior.argmax()], pytest.approx(posterior.max(), rel=1e-4))
        for posterior in expected
    ]


def test_long_text_outweighs_host_prior_and_declared_language(verdicts):
    assert (verdicts["by text"]["declared"], verdicts["by text"]["language"]) == (
        "en",
        "de",
    )


def test_unreliable_language_tag_gives_lower_confidence(verdicts):
    assert (
        verdicts["blind tag"]["confidence"] < verdicts["by declaration"]["confidence"]
    )


def test_profiles_classify_held_out_documents_accurately(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    trained_profiles = learn_profiles(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1")
    table = held_out.toArrow()
    predicted_indices = trained_profiles.evidence(
        table["text"].combine_chunks()
    ).argmax(axis=1)
    is_correct = [
        trained_profiles.languages[n] == lang
        for n, lang in zip(predicted_indices, table["lang"].to_pylist())
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_handles_empty_inputs(spark, profiles):
    assert profiles.languages == ["de", "en", "fr"]
    assert identify_languages(make_df(spark, [], PAGES_SCHEMA), profiles).count() == 0
    empty_profiles = learn_profiles(make_df(spark, [], "lang string, text string"))
    result = identify_languages(
        make_df(spark, [("1", None, "text")], PAGES_SCHEMA), empty_profiles
    )
    assert collect_sorted_tuples(result) == [("1", None, None, None, "und", 0.0)]


def test_extracts_host_domain_and_tld_from_url(spark):
    expected = [
        ("//localhost", "localhost", "localhost", None),
        (
            "HTTP://u:p@A.b.Example.co.uk.:80/x@y",
            "a.b.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        ("http://192.0.2.1/a.de", "192.0.2.1", "192.0.2.1", None),
        ("https://www.example.org?q", "www.example.org", "example.org", "org"),
        ("mailto:someone", None, None, None),
    ]
    urls = make_df(spark, [row[:1] for row in expected], "url string")
    host = web.extract_host(col("url"))
    assert (
        collect_sorted_tuples(
            urls.select(
                "url", host, web.extract_registered_domain(host), web.extract_tld(host)
            )
        )
        == expected
    )


def test_extracts_declared_language_and_text_from_html(spark):
    pages = [
        '<meta content="pt-BR" http-equiv="Content-Language"><nav><a>x</a></nav>a &amp; <b>b</b>',
        '<HTML xml:lang=de><script>x="</p>"</script>1 < 2<!-- note --><nav>open<style>unclosed',
        "<nav><p" * 50_000,
    ]
    df = make_df(spark, list(enumerate(pages)), "n int, html string")
    html = col("html")
    result = collect_sorted_tuples(
        df.select("n", web.extract_declared_language(html), web.extract_page_text(html))
    )
    assert [(declared, text.split()[:4]) for _, declared, text in result] == [
        ("pt", ["a", "b"]),
        ("de", ["1", "<", "2", "open"]),
        (None, ["<p"] * 4),
    ]
