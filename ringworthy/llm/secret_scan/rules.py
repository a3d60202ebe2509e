"""Regex rules for secret detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A detection rule defined by a Java regex that must not match the empty string.

    Non-overlapping matches are found left to right. Those whose ``secret_group`` is shorter
    than ``min_length`` are then dropped. A finding spans the whole match.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 0


# Assignments to credential-like names, AWS access key IDs, and long hex strings.
BASIC_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The basic rules plus the published formats of widely used credentials.
RULES = (
    *BASIC_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY[A-Z ]*-----[A-Za-z0-9+/=\r\n]*",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]*"
    ),
    Rule("bearer", r"(?i)bearer +[A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/:@]++@"),
)
