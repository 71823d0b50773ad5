"""Tests for tokenization, encryption and redaction."""

import hashlib
import hmac
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeveil.errors import ColumnListError, SettingsError
from lakeveil.functions.ciphers import decrypt
from lakeveil.functions.secret import Secret
from lakeveil.operators.protect import DigitEncryptor, Encryptor, Tokenizer
from lakeveil.operators.redaction import redact_own_values
from tests.support import (
    EDGE_CASE_TEXTS,
    TEST_KEY,
    SECRET,
    TOKENIZER,
    to_multiset,
    token,
)


@pytest.fixture
def cells(spark):
    rows = [(i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    return spark.createDataFrame(rows, "id int, value string, plain string")


def test_tokens_are_hmac_of_exact_text(cells):
    for row in TOKENIZER.protect(cells, ["value"]).collect():
        assert row.value == token(row.plain)


@pytest.mark.parametrize("size", [1, 64, 65, 200])
def test_tokenizer_supports_any_key_length(spark, size):
    key = bytes(range(size))
    (result,) = (
        Tokenizer(Secret(key)).protect(spark.sql("SELECT 'x' AS v"), ["v"]).first()
    )
    assert result == hmac.new(key, b"x", "sha256").hexdigest()


def test_rejects_empty_secret():
    with pytest.raises(SettingsError):
        Secret("")


def test_scoped_tokens_differ_by_column_and_emails_are_normalized(spark):
    df = spark.sql("SELECT ' A@x.org' AS Name, ' A@x.org' AS email")
    protected = Tokenizer(SECRET, "app:t", emails=["EMAIL"]).protect(df, df.columns)
    assert to_multiset(protected) == to_multiset(
        [(token("app:t:name: A@x.org"), token("app:t:email:a@x.org"))]
    )


@pytest.mark.parametrize(
    "protector", [TOKENIZER, Encryptor(SECRET), DigitEncryptor(SECRET)]
)
def test_key_does_not_leak_into_plans_or_errors(cells, protector):
    protected = protector.protect(cells, ["value"])
    protected.collect()
    with pytest.raises(AnalysisException) as exc_info:
        protected.select("no_such_column")
    output = (
        f"{protected._jdf.queryExecution().toString()} {exc_info.value} {protector!r}"
    )
    assert TEST_KEY not in output
    assert not re.search("[0-9A-Fa-f]{32}", output)


def test_nested_values_are_tokenized_in_place(spark):
    schema = "homes array<struct<street: string, size: int>>, tags map<string, string>, n int"
    df = spark.createDataFrame(
        [([("Elm", 1), None, (None, 2)], {"k": "v"}, 1), (None, {}, 2)], schema
    )
    protected = TOKENIZER.protect_nested(df, "HOMES.street,tags").orderBy("n").collect()
    assert protected == [
        ([(token("Elm"), 1), None, (None, 2)], {"k": token("v")}, 1),
        (None, {}, 2),
    ]
    fully_tokenized = TOKENIZER.protect_nested(df, "homes").orderBy("n").first()
    assert fully_tokenized.homes[0] == (token("Elm"), token("1"))


@pytest.mark.parametrize("path", ["device.serial", "device.serial_no.more", "devise"])
def test_invalid_nested_path_raises(spark, path):
    with pytest.raises(ColumnListError):
        TOKENIZER.protect_nested(
            spark.sql("SELECT named_struct('serial_no', 'x') AS device"), path
        )


def test_encryption_is_nondeterministic_and_round_trips(spark, cells):
    encryptor = Encryptor(SECRET)
    encrypted_df = spark.createDataFrame(
        encryptor.protect(cells, ["value"]).collect(), cells.schema
    )
    non_null_rows = [row for row in encrypted_df.collect() if row.plain is not None]
    assert len({row.value for row in non_null_rows}) == len(non_null_rows)
    for row in non_null_rows:
        assert re.fullmatch(
            f"[0-9a-f]{{{56 + 2 * len(row.plain.encode())}}}", row.value
        )
    assert to_multiset(encryptor.reveal(encrypted_df, ["value"])) == to_multiset(cells)
    assert set(
        to_multiset(
            Encryptor(Secret("other")).reveal(encrypted_df, ["value"]).select("value")
        )
    ) == {(None,)}


def test_encryption_uses_nonce_ciphertext_tag_layout_and_sha256_key(spark):
    # Test case 14 of the GCM specification: a zero key, nonce and block.
    payload_hex = (
        "00" * 12
        + "cea7403d4d606b6e074ec5d3baf39d18"
        + "d0d1c8a799996bf0265b98b5d48ab919"
    )
    zero_key = F.struct(F.lit(bytes(32)).alias("cipher_key"))
    assert (
        spark.range(1).select(decrypt(F.lit(payload_hex), zero_key)).first()[0]
        == "\0" * 16
    )

    encrypted_df = Encryptor(SECRET).protect(
        spark.sql("SELECT 'Ada' AS name"), ["name"]
    )
    plaintext = F.aes_decrypt(
        F.unhex("name"), F.lit(hashlib.sha256(TEST_KEY.encode()).digest())
    )
    assert encrypted_df.select(plaintext).first()[0] == b"Ada"


def test_bound_ciphertext_decrypts_to_null_in_another_row_or_column(cells):
    encryptor = Encryptor(SECRET, bind_to="id")
    encrypted_df = encryptor.protect(cells, ["value"])
    assert to_multiset(encryptor.reveal(encrypted_df, ["value"])) == to_multiset(cells)
    shifted_df = encrypted_df.withColumn("id", F.col("id") + 1)
    assert encryptor.reveal(shifted_df, ["value"]).filter("value IS NOT NULL").isEmpty()
    renamed_df = encrypted_df.withColumnRenamed("value", "other")
    assert encryptor.reveal(renamed_df, ["other"]).filter("other IS NOT NULL").isEmpty()


def test_invalid_ciphertext_decrypts_to_null(spark):
    df = spark.createDataFrame([("",), ("zz",), ("abc",), ("00" * 40,)], "value string")
    assert set(to_multiset(Encryptor(SECRET).reveal(df, ["value"]))) == {(None,)}


def encrypt_digits(spark, texts, secret=SECRET):
    encryptor = DigitEncryptor(secret)
    df = spark.createDataFrame(
        [(text, text) for text in texts], "plain string, value string"
    )
    protected = encryptor.protect(df, ["value"])
    assert to_multiset(encryptor.reveal(protected, ["value"])) == to_multiset(df)
    return dict(protected.collect())


def test_digit_encryption_preserves_format(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "0",
        "+1 (555) 000-0000",
        "😀1😀2😀3",
        "٣ 4",
        "0" * 25,
        "12-" * 400,
    ]
    for plaintext, protected in encrypt_digits(spark, texts).items():
        assert (
            protected is None
            if plaintext is None
            else re.sub("[0-9]", "0", protected) == re.sub("[0-9]", "0", plaintext)
        )


@pytest.mark.parametrize("length", [1, 2, 3])
def test_digit_encryption_is_a_permutation(spark, length):
    numbers = [f"{number:0{length}}" for number in range(10**length)]
    assert sorted(encrypt_digits(spark, numbers).values()) == numbers


def test_digit_encryption_ignores_punctuation_and_hides_prefixes(spark):
    numbers = [f"555000{number:04}" for number in range(300)]
    protected = encrypt_digits(spark, [*numbers, "555-000-0007"])
    assert protected["555-000-0007"].replace("-", "") == protected["5550000007"]
    assert len({protected[number][:5] for number in numbers}) > 290
    assert encrypt_digits(spark, numbers[:1], Secret("other")) != {
        numbers[0]: protected[numbers[0]]
    }


@pytest.mark.parametrize(
    "notes, redacted",
    [
        ("Ask ADA (ada@x.org), not adam", "Ask [*] ([*]), not [*]m"),
        ("a(b+ \\E$1 and a(bb", "[*] and a(bb"),
        (
            "Bo is too short, ÁDA is another name",
            "Bo is too short, ÁDA is another name",
        ),
        ("", ""),
        (None, None),
    ],
)
def test_redacts_same_row_values_from_free_text(spark, notes, redacted):
    schema = (
        "notes string, name string, email string, odd string, short string, none string"
    )
    df = spark.createDataFrame(
        [(notes, " Ada ", "ada@x.org", "a(b+ \\E$1", "Bo", None)], schema
    )
    result = redact_own_values(df, "notes", df.columns[1:])
    assert result.columns == df.columns and result.first().notes == redacted
