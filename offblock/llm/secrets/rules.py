"""Secret detection rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A kind of secret and the Java regular expression that detects it.

    Matching is leftmost and non-overlapping. The secret is the capturing `group`, which must end
    where the match ends; use a lookahead for any required trailing context. A match whose secret
    has fewer than `min_length` code points is dropped, and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Credentials that have a published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]{1,128}:([^\s/@\[\]]{1,128})(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES
