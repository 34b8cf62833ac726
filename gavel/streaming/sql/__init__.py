"""SQL statements of what the streaming jobs hold once their whole input has arrived."""

from __future__ import annotations

from importlib import resources

STREAM_SQL: dict[str, str] = {
    entry.name[: -len(".sql")]: entry.read_text()
    for entry in resources.files(__name__).iterdir()
    if entry.name.endswith(".sql")
}
