"""Quoting helpers for identifiers and string literals interpolated into SQL."""


def identifier(name: str) -> str:
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def literal(text: str) -> str:
    escaped = text.translate({ord("\\"): r"\\", ord("'"): r"\'"})
    return f"'{escaped}'"
