"""The chat template: turn delimiters and escaping of control tokens in message text."""

import re

BEGIN, END = "<s>", "</s>"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", END),
}
_ROLE_BY_OPENING_TAG = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}

# Matches the first character of a control token, including one that is already backslash-escaped.
_CONTROL_START = r"<(?=\\*/?s>)|\[(?=\\*/?(?:INST|REPLY|ROLE|SYS|TEXT)\])"
_TO_ESCAPE = re.compile(f"({_CONTROL_START})")
_ESCAPED = re.compile(rf"({_CONTROL_START})\\")
_TURN_PATTERN = re.compile(
    r"(?:(\[(?:INST|REPLY|SYS)\])|\[ROLE\](.*?)\[TEXT\])(.*?)(?:</s>|\[/(?:INST|ROLE|SYS)\])",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Insert a backslash after each control token's first character; other text is unchanged."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marks(role: str) -> tuple[str, str]:
    """Return a role's opening and closing delimiters. Custom roles are named in the opening one."""
    return _ROLE_DELIMITERS.get(role) or (f"[ROLE]{escape(role)}[TEXT]", "[/ROLE]")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation window into ``(role, text)`` pairs."""
    return [
        (_ROLE_BY_OPENING_TAG.get(opening_tag) or unescape(role), unescape(text))
        for opening_tag, role, text in _TURN_PATTERN.findall(formatted)
    ]
