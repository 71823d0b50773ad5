"""Keyed tokenization and authenticated encryption. All functions return null for null input.

``keys`` is a column that holds :meth:`lakeveil.functions.secret.Secret.keys`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def token(text: Column, keys: Column) -> Column:
    """Return the lowercase hex HMAC-SHA-256 of the UTF-8 text: a deterministic, one-way token."""
    inner_hash = F.sha2(F.concat(keys["inner_pad"], text.cast("binary")), 256)
    return F.sha2(F.concat(keys["outer_pad"], F.unhex(inner_hash)), 256)


def fingerprint(text: Column, keys: Column) -> Column:
    """Return a 16-byte keyed, one-way hash of the text, for use in joins and persisted state.

    It needs half the hashing and a quarter of the storage of a :func:`token`.
    """
    digest = F.sha2(F.concat(keys["fingerprint_key"], text.cast("binary")), 256)
    return F.unhex(F.substring(digest, 1, 32))


def encrypt(text: Column, keys: Column, context: Column | None = None) -> Column:
    """Encrypt with AES-256-GCM to lowercase hex: random 12-byte nonce, ciphertext, 16-byte tag.

    If ``context`` (associated data) is given, decryption requires the same context.
    """
    return F.lower(F.hex(F.aes_encrypt(text, keys["cipher_key"], aad=context)))


def decrypt(ciphertext: Column, keys: Column, context: Column | None = None) -> Column:
    """Decrypt the output of :func:`encrypt`; null if the key is wrong or the ciphertext altered."""
    return F.try_aes_decrypt(F.unhex(ciphertext), keys["cipher_key"], aad=context).cast(
        "string"
    )
