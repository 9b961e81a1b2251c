"""Pieces of the reference SQL (DuckDB dialect) that states what the jobs return.

The reference SQL is an independent statement of each job's result over the same
tables, used by the tests. These helpers spell the shared rules once: the line key,
the keyed draws and the number formats.
"""

from __future__ import annotations

from tablesynth.functions.draws import TWO_POW_52
from tablesynth.functions.text import INTEGER_PATTERN, POSITION_PATTERN, WHITESPACE
from tablesynth.operators.columns import ASCII_LETTERS, LETTERS_PER_DRAW, decimal_precision

WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
INT_RE = INTEGER_PATTERN.removeprefix("^").removesuffix(r"\z")
POS_RE = POSITION_PATTERN.removeprefix("^").removesuffix(r"\z")


def stripped(col: str) -> str:
    return f"trim({col}, {WS})"


def int64(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{INT_RE}') THEN TRY_CAST({text} AS BIGINT) END"


def int32(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{INT_RE}') THEN TRY_CAST({text} AS INTEGER) END"


def lines_cte(name: str, table: str, extra: str = "") -> str:
    """CTE ``name`` over a line table: its columns plus line, key and kind."""
    key = int64("split_part(line, ',', 1)")
    cols = f"{extra}, " if extra else ""
    return (f"{name} AS (SELECT *, CASE WHEN line = '' THEN 'blank' WHEN key IS NULL THEN 'bad' "
            f"ELSE 'good' END AS kind FROM (SELECT {cols}line, {key} AS key FROM "
            f"(SELECT *, {stripped('value')} AS line FROM {table})))")


def h(seed: int, tag: str, *keys: str) -> str:
    """The 52-bit keyed draw of ``keyed_hash``."""
    parts = ", ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"(CASE WHEN {nulls} THEN NULL ELSE CAST(concat('0x', substr(md5(concat_ws(':', "
            f"'{seed}', '{tag}', {parts})), 1, 13)) AS BIGINT) END)")


def content(*columns: str) -> str:
    """One text from several columns, as ``length_prefixed`` builds it."""
    texts = [f"coalesce(CAST({c} AS VARCHAR), chr(0) || 'null')" for c in columns]
    return "concat_ws('|', " + ", ".join(f"length({t}) || '#' || {t}" for t in texts) + ")"


def u(seed: int, tag: str, *keys: str) -> str:
    return f"(CAST({h(seed, tag, *keys)} AS DOUBLE) / {TWO_POW_52})"


def uniform_int(seed: int, tag: str, key: str, lo: int, hi: int) -> str:
    return f"CAST({lo} + {h(seed, tag, key)} % {hi - lo + 1} AS INTEGER)"


def cents(seed: int, tag: str, key: str, lo: float, hi: float) -> str:
    lo_c, span = round(lo * 100), round(hi * 100) - round(lo * 100)
    p = decimal_precision(lo, hi)
    return (f"CAST(CAST({lo_c} + CAST(floor({u(seed, tag, key)} * {float(span)} + 0.5) AS BIGINT) "
            f"AS DECIMAL(18,0)) * 0.01 AS DECIMAL({p},2))")


def letters(seed: int, tag: str, key: str, lo: int, hi: int) -> str:
    """Six base-52 digits per 52-bit draw, as ``with_letters`` builds them."""
    length = f"({lo} + {h(seed, tag + '.len', key)} % {hi - lo + 1})"
    parts = []
    for i in range(hi):
        draw = h(seed, tag, key, str(i // LETTERS_PER_DRAW + 1))
        parts.append(f"substr('{ASCII_LETTERS}', CAST(({draw} // {52 ** (i % LETTERS_PER_DRAW)}) % 52 + 1 AS INTEGER), 1)")
    full = " || ".join(parts) if parts else "''"
    return f"CASE WHEN {length} >= 1 THEN substr({full}, 1, {length}) ELSE '' END"


def csv_field(expr: str) -> str:
    s = f"coalesce(CAST({expr} AS VARCHAR), '')"
    return (f"CASE WHEN regexp_matches({s}, '[,\"\\r\\n]') THEN '\"' || replace({s}, '\"', '\"\"') || '\"' "
            f"ELSE {s} END")


def shortest(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '(\\.[0-9])0$', '\\1')"


def people_fields_cte(name: str, table: str) -> str:
    """CTE ``name``: stripped non-blank people lines with ok and the typed fields."""
    f = [f"f[{i}]" for i in range(1, 6)]
    ok = (f"(len(f) = 5 AND {int64(f[0])} IS NOT NULL "
          f"AND ({f[1]} = '' OR regexp_full_match({f[1]}, '{POS_RE}')) "
          f"AND ({f[2]} = '' OR regexp_full_match({f[2]}, '{POS_RE}')) "
          f"AND ({f[3]} = '' OR {int32(f[3])} IS NOT NULL))")
    return (f"{name} AS (SELECT value, ok, "
            f"CASE WHEN ok THEN {int64(f[0])} END AS id, "
            f"CASE WHEN ok THEN TRY_CAST(NULLIF({f[1]}, '') AS DECIMAL(7,2)) END AS x, "
            f"CASE WHEN ok THEN TRY_CAST(NULLIF({f[2]}, '') AS DECIMAL(7,2)) END AS y, "
            f"CASE WHEN ok THEN {int32(f'NULLIF({f[3]}, {chr(39)}{chr(39)})')} END AS age, "
            f"CASE WHEN ok THEN NULLIF({f[4]}, '') END AS gender "
            f"FROM (SELECT value, f, {ok} AS ok FROM (SELECT value, string_split(line, ',') AS f "
            f"FROM (SELECT value, {stripped('value')} AS line FROM {table}) WHERE line <> '')))")
