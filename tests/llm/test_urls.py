"""Test URL rule matching and the tree model's holdout accuracy. All URLs are synthetic."""

import random

import pytest

from lakeveil.llm import queries, urls

PAGES_SCHEMA = (
    "page_id long, url string, host string, features string, `odd.name` string"
)


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)

    def random_word(alphabet="aeioubcdlmnrst"):
        return "".join(rng.choices(alphabet, k=rng.randint(4, 9)))

    def make_malicious_url():
        host = rng.choice(
            [
                f"{random_word('bcxzq0123456789')}.{random_word()}",
                f"{random_word()}-{random_word()}-win",
            ]
        )
        query = "&".join(
            f"{random_word()}={rng.getrandbits(30)}" for _ in range(rng.randint(0, 4))
        )
        return (
            f"http://{host}.{rng.choice(['top', 'top', 'com'])}/{random_word()}?{query}"
        )

    def make_benign_url():
        path = "/".join(random_word() for _ in range(rng.randint(0, 4)))
        host = f"{rng.choice(['www.', ''])}{random_word()}.{rng.choice(['org', 'com'])}"
        return f"https://{host}/{path}"

    return [
        (
            (make_malicious_url(), True)
            if rng.random() < 0.2
            else (make_benign_url(), False)
        )
        for _ in range(count)
    ]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "url string, label boolean")


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_labelled_urls(1, 3000), (None, None), (None, False), ("", False)]
    return urls.train_url_model(create_labelled_df(spark, rows), max_training_rows=1000)


def test_classifier_meets_holdout_accuracy(spark, model):
    result = urls.classify_urls(
        create_labelled_df(spark, generate_labelled_urls(2, 1000)), [], model
    ).collect()
    assert sum((row.verdict == "block") == row.label for row in result) >= 970
    assert sum(row.urls for row in model.suffixes.collect()) == 3002


def test_rule_matching_on_edge_case_urls(spark, model):
    expected = {
        "https://M.Example.ORG/es/1?x=/": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123#a": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x://com/de/\nnext://b": ("com", "/de/\nnext://b", "com/de/", "block"),
        "://É.com/fr/"
        + "a" * 200_000: ("É.com", "/fr/" + "a" * 200_000, "com/fr/", "allow"),
        "http://example.org": ("example.org", "", None),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [(None, url, "mine", "mine", "mine") for url in [*expected, None]]
    result = urls.classify_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA), queries.URL_RULES, model
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (
            *expected[row.url],
            model_verdict,
        )[:4]
        assert row.features == row["odd.name"] == "mine"


def test_handles_rule_ties_empty_input_and_single_class_labels(spark, model):
    page_df = create_labelled_df(spark, [("http://a.example/", None)])
    tied_rules = [
        urls.UrlRule("allow", "a.example"),
        urls.UrlRule("block", "A.example"),
    ]
    assert urls.classify_urls(page_df, tied_rules, model).first().verdict == "block"
    assert (
        urls.classify_urls(create_labelled_df(spark, []), tied_rules, model).count()
        == 0
    )
    for rows, verdict in (([], "allow"), ([("http://b.example/", True)], "block")):
        constant_model = urls.train_url_model(create_labelled_df(spark, rows))
        assert (
            urls.classify_urls(page_df, [], constant_model).first().verdict == verdict
        )


def test_learns_keywords_from_many_hosts_not_one_large_site(spark):
    names = [f"{letter}ville" for letter in "abcdefghijklmnop"]
    rows = [
        (f"http://{name}{separator}{word}.example/", word == "casino")
        for name in names
        for separator in "-."
        for word in ("casino", "casita")
    ]
    model = urls.train_url_model(
        create_labelled_df(spark, rows + [("http://busy.example/1", True)] * 30)
    )
    assert model.alarm_words == ("casino",)
    holdout_rows = [
        ("http://casino.example/", True),
        ("http://red-cross.example/", False),
    ]
    result = urls.classify_urls(
        create_labelled_df(spark, holdout_rows), [], model
    ).collect()
    assert all((row.verdict == "block") == row.label for row in result)
