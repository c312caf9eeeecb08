"""AES-GCM column encryption. Ciphertexts have the format ``{key id}:{hex digits}``."""

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    coalesce,
    concat,
    isnull,
    lit,
    lower,
    raise_error,
    regexp_extract,
    try_aes_decrypt,
    try_element_at,
    unhex,
    when,
)

from askveil.functions.text import format_template

_KEY_ID = re.compile(r"[A-Za-z0-9_.-]+")
_KEY_LENGTHS = (16, 24, 32)


def secret_column(spark: SparkSession, value: pa.Scalar) -> Column:
    """Pass a constant to tasks as data, keeping it out of query plans and logs."""
    return spark.createDataFrame(pa.table({"secret": pa.repeat(value, 1)})).scalar()


def extract_key_id(ciphertext: Column) -> Column:
    """Return the ciphertext's key ID prefix, or an empty string if it has none."""
    return regexp_extract(ciphertext, rf"\A({_KEY_ID.pattern}):", 1)


def _extract_encrypted_bytes(ciphertext: Column) -> Column:
    """Decode the hex after the key ID. Malformed hex yields empty bytes, which fail to decrypt."""
    hex_digits = regexp_extract(ciphertext, r"\A[^:]*+:((?:[0-9a-fA-F]{2})*+)\z", 1)
    return unhex(hex_digits)


class KeyRing:
    """AES keys indexed by ID and passed to executors through ``secret_column``."""

    def __init__(self, spark: SparkSession, keys: Mapping[str, bytes]) -> None:
        for key_id, key in keys.items():
            if not _KEY_ID.fullmatch(key_id):
                raise ValueError(f"key id {key_id!r} must match {_KEY_ID.pattern}")
            if len(key) not in _KEY_LENGTHS:
                raise ValueError(f"key {key_id!r} must have 16, 24 or 32 bytes")
        key_map = pa.scalar(list(keys.items()), pa.map_(pa.string(), pa.binary()))
        self._keys = secret_column(spark, key_map)
        self._key_ids = list(keys)

    def __contains__(self, key_id: str) -> bool:
        return key_id in self._key_ids

    def fault(self, ciphertext: Column) -> Column:
        """Return the decryption failure reason (``no_key`` or ``damaged``), or null on success."""
        is_corrupt = isnull(self.try_decrypt(ciphertext))
        return when(~self.has_key_for(ciphertext), "no_key").when(is_corrupt, "damaged")

    def has_key_for(self, ciphertext: Column) -> Column:
        """Return whether the ciphertext's key ID is in this key ring. Never null."""
        return extract_key_id(ciphertext).isin(self._key_ids).eqNullSafe(True)

    def _required_key(self, key_id: Column) -> Column:
        error = raise_error(
            format_template("the key ring has no key '{key_id}'", key_id=key_id)
        )
        return coalesce(try_element_at(self._keys, key_id), error)

    def encrypt(self, value: Column, key_id: Column) -> Column:
        """Encrypt text with the given key. Equal values produce different ciphertexts."""
        encrypted = aes_encrypt(value.cast("binary"), self._required_key(key_id))
        return concat(key_id, lit(":"), lower(F.hex(encrypted)))

    def decrypt(self, ciphertext: Column) -> Column:
        """Return the plaintext, failing the job if the ciphertext cannot be decrypted."""
        key = self._required_key(extract_key_id(ciphertext))
        return aes_decrypt(_extract_encrypted_bytes(ciphertext), key).cast("string")

    def try_decrypt(self, ciphertext: Column) -> Column:
        """Return the plaintext, or null if the ciphertext cannot be decrypted."""
        key = try_element_at(self._keys, extract_key_id(ciphertext))
        return try_aes_decrypt(_extract_encrypted_bytes(ciphertext), key).cast("string")
