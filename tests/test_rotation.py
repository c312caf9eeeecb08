"""Tests for encryption key rotation. All keys, answers and corrupt ciphertexts are synthetic."""

import hashlib
import re
from collections import Counter
from functools import partial

from pyspark.sql.functions import lit

from askveil.functions.encryption import KeyRing
from askveil.jobs.maintenance import to_encrypted_store_schema
from askveil.jobs.rotation import rotate_key
from askveil.queries.lifecycle import rotate_encrypted_store
from tests.support.clinic import BASE_TIME
from tests.support.faults import stop_before_publishing
from tests.support.tables import (
    collect_dicts,
    make_df,
    read_rows,
    collect_sorted_tuples,
)

KEYS = {name: f"made-up key: {name:>3}".encode() for name in ("a", "b", "c", "new")}


def test_rotation_resumes_and_skips_undecryptable_rows(spark, lake):
    store = lake.encrypted
    all_keys = KeyRing(spark, KEYS)
    key_ids_df = make_df(
        spark,
        list(enumerate(["a", "b", "c", "new"])),
        "answer_id bigint, key_id string",
    )
    valid = collect_sorted_tuples(
        key_ids_df.select("answer_id", all_keys.encrypt(lit(" é"), key_ids_df.key_id))
    )
    invalid = list(enumerate([None, "a:00", valid[3][1][:-2], "x"], 4))
    rows = [
        (n, n, "visit", "phone", BASE_TIME, ciphertext)
        for n, ciphertext in valid + invalid
    ]
    store.append(to_encrypted_store_schema(make_df(spark, rows, "encrypted_answers")))

    def read_and_verify_store() -> list[tuple]:
        df = store.while_still(store.read)
        assert (
            collect_sorted_tuples(df.select(all_keys.try_decrypt(df.ciphertext)))[4:]
            == [(" é",)] * 4
        )
        return collect_sorted_tuples(
            df.select("answer_id", "ciphertext", "rotated_from")
        )

    keys = KeyRing(
        spark, {key_id: key for key_id, key in KEYS.items() if key_id != "c"}
    )
    rotate = partial(rotate_key, store, keys, "new", lake.unopened, folders_per_step=1)
    assert not rotate(most_steps=1)
    first_row = read_and_verify_store()[0]
    with stop_before_publishing(store, "_superseded"):
        rotate()
    assert rotate()
    after_rotation = read_and_verify_store()
    assert (after_rotation[0], [row[2] for row in after_rotation[:4]]) == (
        first_row,
        ["a", "b", None, None],
    )
    assert [row[:2] for row in after_rotation[2:]] == valid[2:] + invalid
    expected_reasons = {
        2: "no_key",
        4: "no_key",
        5: "damaged",
        6: "damaged",
        7: "no_key",
    }
    assert (
        dict(collect_sorted_tuples(lake.unopened.read().select("answer_id", "reason")))
        == expected_reasons
    )

    files = store.read().inputFiles()
    assert rotate()
    assert store.read().inputFiles() == files
    assert rotate_key(store, all_keys, "new", lake.unopened)
    assert (read_and_verify_store()[2][2], lake.unopened.read().count()) == ("c", 4)
    assert store.read(merge_schema=True).columns == store.read().columns


def test_rotation_preserves_sample_plaintext_under_new_key(spark, sample_dir):
    def decrypt_and_hash(ciphertexts: dict[int, str | None]) -> dict[int, tuple]:
        """Return each answer's key ID and plaintext digest, computed independently of askveil."""
        parsed_rows = []
        for answer_id, ciphertext in ciphertexts.items():
            if match := re.fullmatch(
                r"(k20(?:1[89]|2[0-6])):(.*)", ciphertext or "", re.DOTALL
            ):
                hex_payload = (
                    match[2] if re.fullmatch("([0-9a-fA-F]{2})*", match[2]) else ""
                )
                key = hashlib.sha256(f"test-key/{match[1]}".encode()).digest()
                parsed_rows.append(
                    (answer_id, match[1], key, bytes.fromhex(hex_payload))
                )
        df = make_df(
            spark, parsed_rows, "id bigint, key_id string, key binary, sealed binary"
        )
        digests = collect_sorted_tuples(
            df.selectExpr("id", "key_id", "sha2(try_aes_decrypt(sealed, key), 256)")
        )
        return dict.fromkeys(ciphertexts, (None, None)) | {
            row[0]: row[1:] for row in digests
        }

    originals_by_id = {
        row["answer_id"]: row for row in read_rows(sample_dir, "encrypted_answers")
    }
    result = collect_dicts(rotate_encrypted_store(spark, sample_dir))
    before, after = (
        decrypt_and_hash({row["answer_id"]: row["ciphertext"] for row in rows})
        for rows in (originals_by_id.values(), result)
    )
    assert sorted(row["answer_id"] for row in result) == sorted(originals_by_id)
    for row in result:
        original, (key_id, digest) = (
            originals_by_id[row["answer_id"]],
            before[row["answer_id"]],
        )
        failure_reason = (
            "no_key" if key_id is None else "damaged" if digest is None else None
        )
        outcome = failure_reason or ("current" if key_id == "k2026" else "rotated")
        assert (row["outcome"], row["old_key_id"], row["answer_hash"]) == (
            outcome,
            key_id,
            digest,
        )
        is_unchanged = row["ciphertext"] == original["ciphertext"]
        assert row["is_unchanged"] == is_unchanged == (outcome != "rotated")
        assert failure_reason or after[row["answer_id"]] == ("k2026", digest)
        assert all(
            row[column] == original[column]
            for column in ("raw_row_id", "form_id", "field_name")
        )
    assert len(Counter(row["outcome"] for row in result)) == 4
