"""Format-preserving encryption of the digits in a string.

The digits are concatenated and permuted by a Feistel network (Bellare, Rogaway and Spies,
"The FFX Mode of Operation for Format-Preserving Encryption", 2010) whose round function is keyed
SHA-256. It is not the NIST-certified FF1, and like every such cipher it gives little protection to
strings of only a few digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Must be even, so that the two halves end up in their original positions.
_NUM_ROUNDS = 10
# Each half is split into chunks of at most this many digits, so that their sums fit in a bigint.
_CHUNK_DIGITS = 12


def encrypt_digits(text: Column, keys: Column) -> Column:
    """Encrypt the digits 0-9, preserving the length and leaving all other characters in place."""
    return _permute_digits(text, keys, backwards=False)


def decrypt_digits(text: Column, keys: Column) -> Column:
    """Decrypt the output of :func:`encrypt_digits`."""
    return _permute_digits(text, keys, backwards=True)


def _permute_digits(text: Column, keys: Column, backwards: bool) -> Column:
    digits = F.regexp_replace(text, "[^0-9]+", "")
    midpoint = F.ceil(F.length(digits) / 2)
    halves = [
        _split_digit_chunks(F.left(digits, midpoint)),
        _split_digit_chunks(F.substr(digits, midpoint + 1)),
    ]
    first_round = F.lit(1)
    last_round = F.lit(_NUM_ROUNDS)
    rounds = (
        F.sequence(last_round, first_round)
        if backwards
        else F.sequence(first_round, last_round)
    )

    def apply_feistel_round(state: Column, round_number: Column) -> Column:
        left, right = state[0], state[1]
        shifted = F.transform(
            left,
            lambda chunk, index: _shift_chunk(
                chunk, [round_number, index, right], keys, backwards
            ),
        )
        return F.array(right, shifted)

    permuted_halves = F.aggregate(
        rounds, F.array(*(halves[::-1] if backwards else halves)), apply_feistel_round
    )
    chunks = F.flatten(F.reverse(permuted_halves) if backwards else permuted_halves)
    # Zero-pad each chunk: adding the modulus prepends a 1, which is stripped after the cast.
    padded_chunks = F.transform(
        chunks, lambda chunk: F.substr((chunk[0] + chunk[1]).cast("string"), F.lit(2))
    )
    new_digits = F.split(F.array_join(padded_chunks, ""), "")
    interleaved = F.zip_with(
        F.split(text, "[0-9]"),
        new_digits,
        lambda non_digits, digit: F.concat_ws("", non_digits, digit),
    )
    return F.array_join(interleaved, "")


def _split_digit_chunks(digits: Column) -> Column:
    """Split a digit string into [value, modulus] chunks, where the modulus is a power of ten."""
    chunks = F.regexp_extract_all(digits, F.lit(f"[0-9]{{1,{_CHUNK_DIGITS}}}"), 0)
    return F.transform(
        chunks,
        lambda chunk: F.array(
            chunk.cast("long"), F.pow(10, F.length(chunk)).cast("long")
        ),
    )


def _shift_chunk(
    chunk: Column, context: list[Column], keys: Column, backwards: bool
) -> Column:
    """Add a keyed hash of the modulus and context to a chunk, or subtract it if ``backwards``."""
    value, modulus = chunk[0], chunk[1]
    message = F.concat_ws(":", *(part.cast("string") for part in (modulus, *context)))
    digest = F.sha2(F.concat(keys["digit_key"], message.cast("binary")), 256)
    # The digest is already pseudorandom; xxhash64 is only a cheap way to convert it to a bigint.
    offset = F.pmod(F.xxhash64(digest), modulus)
    return F.array(
        F.pmod(value - offset if backwards else value + offset, modulus), modulus
    )
