"""Reference SQL (DuckDB dialect) stating what each query returns.

Each query's SQL lives in a ``<query>.sql`` file beside the module that
implements it.  Shared pieces live in ``_<name>.sql`` files and are pulled
in by placeholders, so every expanded statement is standalone SQL over the
landed tables (registered as views under their own names):

* ``{{name}}`` becomes the common table expression ``name AS (<_name.sql>)``;
* ``{{parse(x)}}`` becomes the value parse of the text expression ``x``;
* ``{{query:name}}`` becomes the whole expanded SQL of another query.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("sources", "operators", "plans", "streaming")
_PLACEHOLDER = re.compile(r"\{\{\s*([a-z_0-9]+)(?:\((.*?)\)|:([a-z_0-9]+))?\s*\}\}")
# The value parse: a trimmed signed decimal (fraction, exponent optional), or true/false.
_PARSE = ("(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
          "THEN TRY_CAST(trim({x}) AS DOUBLE) WHEN lower(trim({x})) = 'true' THEN 1.0 "
          "WHEN lower(trim({x})) = 'false' THEN 0.0 END)")


def _files() -> dict[str, str]:
    out = {}
    for sub in PACKAGES:
        base = resources.files("panelfill") / sub
        if not base.is_dir():
            continue
        for f in base.iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return out


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def expand(name: str, files: dict[str, str] | None = None) -> str:
    files = files or _files()

    def sub(m: re.Match) -> str:
        word, arg, ref = m.group(1), m.group(2), m.group(3)
        if word == "parse" and arg is not None:
            return _PARSE.format(x=arg)
        if word == "query" and ref:
            return expand(ref, files)
        body = _PLACEHOLDER.sub(sub, _strip_comments(files["_" + word]))
        return f"{word} AS (\n{body}\n)"

    return _PLACEHOLDER.sub(sub, _strip_comments(files[name]))


def oracle_queries() -> dict[str, str]:
    """Every query with reference SQL, expanded to standalone DuckDB statements."""
    files = _files()
    return {n: expand(n, files) for n in sorted(files) if not n.startswith("_")}
