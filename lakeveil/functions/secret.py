"""Key material that stays out of query plans, event logs and error messages."""

import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from lakeveil.errors import SettingsError

# The SHA-256 block size and the two HMAC pad bytes, from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


class Secret:
    """A master secret from which all tokenization and encryption keys are derived.

    A key passed as a literal is exposed wherever Spark prints a query plan. :meth:`keys` passes
    the keys through a one-row scalar subquery instead, so plans show only the column name.
    """

    def __init__(self, material: str | bytes):
        if not material:
            raise SettingsError("A secret can't be empty.")
        self._material = (
            material.encode() if isinstance(material, str) else bytes(material)
        )

    @classmethod
    def random(cls) -> "Secret":
        """Generate a random secret for values that only need to match within a single run."""
        return cls(secrets.token_bytes(32))

    def __repr__(self) -> str:
        return "Secret(<hidden>)"

    def keys(self, spark: SparkSession) -> Column:
        """Return the derived keys as a struct, for the cipher functions' ``keys`` argument."""
        digest = hashlib.sha256(self._material).digest()
        hmac_key = digest if len(self._material) > _BLOCK_BYTES else self._material
        padded_key = hmac_key.ljust(_BLOCK_BYTES, b"\0")
        derived_keys = {
            "inner_pad": bytes(byte ^ _INNER_PAD for byte in padded_key),
            "outer_pad": bytes(byte ^ _OUTER_PAD for byte in padded_key),
            "cipher_key": digest,
            # The labels are invalid UTF-8, so no published token can equal these keys.
            "fingerprint_key": hmac.digest(
                self._material, b"\xfffingerprints", "sha256"
            ),
            "digit_key": hmac.digest(self._material, b"\xffdigits", "sha256"),
        }
        return spark.createDataFrame(pa.table({"keys": [derived_keys]})).scalar()
