"""Moving stored ciphertext to a new key, in steps that can be stopped and resumed."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, nvl2

from askveil.functions.encryption import KeyRing
from askveil.plans.staging import evaluate_once
from askveil.sources.batches import StoredTable, collect_folders
from askveil.sources.partitions import retried

FOLDERS_PER_STEP = 12


@retried
def rotate_key(
    store: StoredTable,
    keys: KeyRing,
    new_key_id: str,
    unopened: StoredTable | None = None,
    *,
    folders_per_step: int = FOLDERS_PER_STEP,
    most_steps: int | None = None,
) -> bool:
    """Encrypt every answer that can be opened under the new key, with a fresh nonce.

    Each step replaces a few folders and is published on its own. The store itself shows what is
    left, as a rotated answer lies under the new key, with the old one's id as ``rotated_from``. So
    at any stop every answer is there once, a rerun takes up the rest, and the intake may go on.

    An answer that cannot be opened stays exactly as it is, and is tried again by the next run.
    Clear values exist only inside the tasks.

    Args:
        store: An encrypted store.
        keys: The old keys and the new one. An answer is tried only with the key that it names.
        new_key_id: The key to move to.
        unopened: Gets the ``unopened_answers`` when the rotation is complete.
        folders_per_step: Bounds the work that a stop can waste.
        most_steps: Stops the rotation early, to fit it into a maintenance window.

    Returns:
        Whether the rotation is complete.
    """
    if new_key_id not in keys:
        raise ValueError(f"the key ring has no key {new_key_id!r}")
    old = store.while_still(store.read_located).filter(col("key_id") != new_key_id)
    waiting = collect_folders(
        old.filter(isnotnull(keys.try_decrypt(col("ciphertext"))))
    )
    steps = list(batched(waiting, folders_per_step))
    for folders in steps[:most_steps]:
        store.rewrite(folders, lambda rows: _reencrypt_answers(rows, keys, new_key_id))
    is_complete = most_steps is None or len(steps) <= most_steps
    if is_complete and unopened is not None:
        unopened.replace(unopened_answers(store.while_still(store.read), keys))
    return is_complete


def unopened_answers(sealed: DataFrame, keys: KeyRing) -> DataFrame:
    """The answers that the keys cannot open, with a ``reason`` in place of their ciphertext."""
    reason = keys.fault(col("ciphertext"))
    return (
        evaluate_once(sealed, reason=reason)
        .filter("reason IS NOT NULL")
        .drop("ciphertext")
    )


def _reencrypt_answers(sealed: DataFrame, keys: KeyRing, new_key_id: str) -> DataFrame:
    clear, key_id = col("_clear"), lit(new_key_id)
    rotated = {
        "ciphertext": keys.encrypt(clear, key_id),
        "key_id": key_id,
        "rotated_from": col("key_id"),
    }
    opened = evaluate_once(sealed, _clear=keys.try_decrypt(col("ciphertext")))
    changes = {name: nvl2(clear, value, name) for name, value in rotated.items()}
    return opened.withColumns(changes).drop("_clear")
