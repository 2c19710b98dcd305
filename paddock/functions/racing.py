"""Column expressions for racing text.

Everything here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation.  Dirty cells
are read with ``try_cast`` and friends: the session runs in ANSI mode,
where a plain cast of ``中`` or ``---`` would fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten central venues, in venue-code order 01..10.
VENUES = ["札幌", "函館", "福島", "新潟", "東京", "中山", "中京", "京都", "阪神", "小倉"]

# Characters a finishing position can carry around its number:
# 3(降) is a demotion, 2(再) a re-run.
RANK_MARKS = "()降再"

CENTRAL_PATTERN = "|".join(VENUES)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def has_digit(c) -> Column:
    return col(c).rlike("[0-9]")


def rank_text(c) -> Column:
    """The finishing position with its marks stripped from both ends."""
    return F.btrim(col(c), F.lit(RANK_MARKS))


def rank_number(c) -> Column:
    """Finishing position as an int: marks stripped, read as a number, truncated.

    ``3(降)`` gives 3 and ``4.0`` gives 4; text without a digit (中, 取,
    除, 失) gives null.
    """
    t = rank_text(c)
    return F.when(has_digit(t), t.try_cast("double").try_cast("int"))


def truncated_int(c) -> Column:
    """A decimal text truncated toward zero: ``55.5`` gives 55."""
    return col(c).try_cast("double").try_cast("int")


def first_digit_run(c) -> Column:
    return F.nullif(F.regexp_extract(col(c), "[0-9]+", 0), F.lit(""))


def sex_of(c) -> Column:
    """First character of a sex-and-age cell such as ``牝4`` or ``セ10``."""
    return F.nullif(F.substring(col(c), 1, 1), F.lit(""))


def age_of(c) -> Column:
    return first_digit_run(c).try_cast("int")


def body_weight_of(c) -> Column:
    """Weight in kilograms from ``480(+4)``: the digits before the bracket."""
    head = F.substring_index(col(c), "(", 1)
    return first_digit_run(head).try_cast("int")


def weight_change_of(c) -> Column:
    """Signed change inside the brackets of ``480(+4)`` or ``502(-12)``."""
    inner = F.regexp_extract(col(c), r"\(\s*([+-]?[0-9]+)\s*\)", 1)
    return F.nullif(inner, F.lit("")).try_cast("int")


def number_without_commas(c) -> Column:
    """``1,100.5`` as a double; blank or non-numeric text gives null."""
    return F.regexp_replace(col(c), ",", "").try_cast("double")


def whole_number_without_commas(c) -> Column:
    """``1,230`` as a long; blank or non-numeric text gives null."""
    return F.trim(F.regexp_replace(col(c), ",", "")).try_cast("long")


def is_central(meeting) -> Column:
    """True when a meeting text names one of the ten central venues."""
    return col(meeting).rlike(CENTRAL_PATTERN)


def kanji_date(c) -> Column:
    """A date written like ``2024年6月2日``."""
    return F.try_to_date(col(c), "yyyy年M月d日")


def slash_date(c) -> Column:
    """A date written like ``2024/04/07``."""
    return F.try_to_date(col(c), "yyyy/M/d")


def compact_date(c) -> Column:
    """A date written like ``20240602``."""
    return F.when(col(c).rlike("^[0-9]{8}$"), F.try_to_date(col(c), "yyyyMMdd"))


def venue_name(code) -> Column:
    """Venue name for a two-digit code 01..10; any other code gives null."""
    pairs = []
    for i, name in enumerate(VENUES, start=1):
        pairs += [F.lit(f"{i:02d}"), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), col(code))


def race_id_part(race_id, start: int, length: int) -> Column:
    return F.substring(col(race_id), start, length)


def race_year(race_id) -> Column:
    return race_id_part(race_id, 1, 4).try_cast("int")


def decode_race_id(race_id) -> dict[str, Column]:
    """Year, venue code and name, meeting, day and race number of a race ID.

    The ID is year (4), venue (2), meeting (2), day (2), race number (2).
    """
    code = race_id_part(race_id, 5, 2)
    return {
        "year": race_year(race_id),
        "venue_code": code,
        "venue": venue_name(code),
        "meeting": race_id_part(race_id, 7, 2).try_cast("int"),
        "day": race_id_part(race_id, 9, 2).try_cast("int"),
        "race_no": race_id_part(race_id, 11, 2).try_cast("int"),
    }


def id_from_url(url) -> Column:
    """All digits of a URL's last ``/`` segment, query string included."""
    return F.regexp_replace(F.substring_index(col(url), "/", -1), r"[^0-9]", "")


def expand_going(c) -> Column:
    """The card's going abbreviations: 稍 means 稍重 and 不 means 不良."""
    t = col(c)
    return F.when(t == "稍", F.lit("稍重")).when(t == "不", F.lit("不良")).otherwise(t)


def card_surface(part) -> Column:
    """Surface from the card's course part: 障 beats 芝, which beats ダ."""
    p = col(part)
    return (F.when(p.contains("障"), F.lit("障害"))
            .when(p.contains("芝"), F.lit("芝"))
            .when(p.contains("ダ"), F.lit("ダート")))


def after_colon(part) -> Column:
    """Text after the first ``:`` of a part, trimmed; null without a colon."""
    p = col(part)
    return F.when(p.contains(":"), F.trim(F.substring(p, F.instr(p, ":") + 1, 1 << 20)))


def stake_for_return(odds, target: int) -> Column:
    """Smallest multiple of 100 yen that returns ``target`` at these odds.

    ``ceil(target / odds / 100) * 100``, divided in that order; null when
    the odds are null or not positive.
    """
    o = col(odds)
    per_hundred = F.try_divide(F.try_divide(F.lit(float(target)), o), F.lit(100.0))
    return F.when(o > 0, (F.ceil(per_hundred) * 100).cast("long"))


def inverse_score(c) -> Column:
    """``1 / c``, or null when ``c`` is null or not positive."""
    v = col(c)
    return F.when(v > 0, F.lit(1.0) / v)


def format_decimal(c, places: int) -> Column:
    """A fixed-point text without grouping, e.g. 0.1235 for four places."""
    return F.format_string(f"%.{places}f", col(c).cast("double"))
