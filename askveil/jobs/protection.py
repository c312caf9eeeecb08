"""Protection settings for shared data, persisted per lake to prevent accidental downgrades."""

import hashlib
import secrets
from dataclasses import dataclass, field, replace

from askveil.functions.encryption import KeyRing
from askveil.functions.policies import GUIDED, POLICIES, STANDARD, Policy
from askveil.sources.lake import Lake

# Used when no policy has ever been configured for the lake.
DEFAULT_POLICY = GUIDED

_SALT_CHECK_ITERATIONS = 100_000


@dataclass(frozen=True)
class Protection:
    """Protection settings requested for a job. Unset options default to the lake's stored values.

    Attributes:
        policy: How field rules are interpreted.
        curate_all: Whether to also curate forms without PHI.
        salt: A secret prepended to each value before hashing. Once a lake uses a salt, every job
            must supply it; the lake stores only a verifier.
        keys: Used with ``key_id`` to store answers that require encryption during ingestion. Once
            used, keys are required for all later ingestion.
        key_id: The id of the encryption key.
        allow_weaker: Confirms a change that may weaken protection.
    """

    policy: Policy | None = None
    curate_all: bool | None = None
    salt: str | None = field(default=None, repr=False)
    keys: KeyRing | None = None
    key_id: str | None = None
    allow_weaker: bool = False

    def settled_for(self, lake: Lake, takes_in: bool = False) -> "Protection":
        """Resolve unset options, reject unconfirmed downgrades, and persist any changes.

        Args:
            lake: The lake that the job writes to.
            takes_in: Whether the job ingests new responses, and so has answers to encrypt.
        """
        stored = lake.protection.read() or {}
        old_policy = POLICIES.get(stored.get("policy"))
        policy = self.policy or old_policy or DEFAULT_POLICY
        curate_all = (
            stored.get("curate_all", False)
            if self.curate_all is None
            else self.curate_all
        )
        if self.keys and not (self.key_id and policy is GUIDED):
            raise ValueError("encrypting needs a key id and the guided policy")

        nonce = stored.get("nonce") or secrets.token_hex(16)
        resolved = {
            "policy": next(
                name for name, candidate in POLICIES.items() if candidate is policy
            ),
            "curate_all": curate_all,
            "encrypts": bool(self.keys) if takes_in else stored.get("encrypts", False),
            "nonce": nonce,
            "salt_check": (
                _compute_salt_verifier(self.salt, nonce) if self.salt else None
            ),
        }
        downgrade_checks = {
            f"leave the policy {stored.get('policy')}": old_policy
            and not _covers_policy(policy, old_policy),
            "drop or change the salt": stored.get("salt_check")
            not in (None, resolved["salt_check"]),
            "stop encrypting": stored.get("encrypts") and not resolved["encrypts"],
        }
        downgrades = [
            description for description, applies in downgrade_checks.items() if applies
        ]
        if downgrades and not self.allow_weaker:
            raise ValueError(
                f"this would {' and '.join(downgrades)}; confirm it with allow_weaker"
            )
        if resolved != stored:
            lake.protection.write(resolved)
        return replace(self, policy=policy, curate_all=curate_all)


def _covers_policy(policy: Policy, old_policy: Policy) -> bool:
    """Return whether ``policy`` protects every field that ``old_policy`` does."""
    return policy in (old_policy, GUIDED) or (
        old_policy is STANDARD and policy.hides_respondent
    )


def _compute_salt_verifier(salt: str, nonce: str) -> str:
    digest = hashlib.pbkdf2_hmac(
        "sha256", salt.encode(), nonce.encode(), _SALT_CHECK_ITERATIONS
    )
    return digest.hex()


INHERITED_PROTECTION = Protection()
