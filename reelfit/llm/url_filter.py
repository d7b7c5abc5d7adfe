"""Allowing and blocking URLs by site rules and glob patterns.

Both kinds of rule are compiled into bit-parallel automata (:mod:`reelfit.llm.globs`), which try
all patterns in one reading of a URL. URLs are taken apart natively, and nothing is shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices
from reelfit.llm.columns import ascii_lower, text_or_empty, with_struct_fields
from reelfit.llm.globs import GlobAutomaton, escape
from reelfit.runtime.scratch import materialize

# Canonical URLs that rarely hold prose: gambling, adult, pharmacy, advertising and link-farm
# hosts, then account pages, session links and downloads.
BLOCKED_GLOBS = (
    "*casino*/**",
    "*[.-]bets[.-]*/**",
    "*[.-]poker[.-]*/**",
    "*[.-]adult[.-]*/**",
    "*porn*/**",
    "*.xxx/**",
    "*[.-]pills[.-]*/**",
    "*[.-]ads[.-]*/**",
    "*.ad[0-9]*/**",
    "*[.-]spam[.-]*/**",
    "**/wp-admin/**",
    "**/wp-login.php\\?**",
    "**/login\\?**",
    "**/cart\\?**",
    "**[?&;]*sessionid=**",
    "*/**.exe\\?**",
    "*/**.apk\\?**",
    "*/**.zip\\?**",
)

# The masks travel with the tasks and take 64 bytes for each byte of a pattern.
PASS_BYTES = 1 << 20

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """A verdict on ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block") or not self.path.startswith("/"):
            raise ValueError(
                f"a rule needs allow or block, and a path that starts with /: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{escape(self.host.lower() + self.path)}**"


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocked_globs: Sequence[str] = BLOCKED_GLOBS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule``, ``glob`` and ``verdict`` for ``url``.

    The longest site rule that fits host and path as written decides; of equally long ones, the
    first. Without one, a URL is blocked if one of ``blocked_globs`` matches its canonical form.
    ``rule`` and ``glob`` name what matched, or are null.

    Lists may be of any length. Every ``pass_bytes`` of patterns get an automaton and a pass of
    their own, with the rows stored in between, which bounds a task's memory and changes no verdict.

    A null URL, or one without ``://``, has an empty host and path and is judged like any other,
    which by default allows it. A long URL is read whole, repeated rows each get the same verdict,
    and no rows give no rows. Other columns pass through, unless a result replaces them by name.
    """
    host, path, query = (
        F.regexp_extract(text_or_empty("url"), _URL_PATTERN, part) for part in (1, 2, 3)
    )
    rows = pages.withColumns({"host": ascii_lower(host), "path": path})
    rows = rows.withColumn(
        "canonical_url", _canonicalize_url(F.col("host"), F.col("path"), query)
    )
    rows = rows.withColumns(
        dict.fromkeys(("rule", "glob", "verdict"), F.lit(None).cast("string"))
    )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    passes = zip_longest(
        _batch_by_size(longest_first, lambda rule: rule.glob, pass_bytes),
        _batch_by_size(blocked_globs, str, pass_bytes),
        fillvalue=[],
    )
    for number, (own_rules, own_globs) in enumerate(passes):
        rows = _with_matches(
            materialize(rows) if number else rows, own_rules, own_globs
        )
    by_glob = F.when(F.isnull("glob"), "allow").otherwise("block")
    return rows.withColumn("verdict", F.coalesce("verdict", by_glob))


def _batch_by_size(
    items: Sequence, pattern_of: Callable, most_bytes: int
) -> Iterator[list]:
    part, n_bytes = [], 0
    for item in items:
        size = len(pattern_of(item).encode())
        if part and n_bytes + size > most_bytes:
            yield part
            part, n_bytes = [], 0
        part.append(item)
        n_bytes += size
    if part:
        yield part


def _with_matches(
    rows: DataFrame, rules: list[SiteRule], globs: list[str]
) -> DataFrame:
    """Fill in the first of these rules and globs to match, where no earlier pass found one."""
    sites = GlobAutomaton([rule.glob for rule in rules])
    blocked = GlobAutomaton(globs)
    names = [rule.name for rule in rules]
    verdicts = [rule.verdict for rule in rules]

    def pick(values: Sequence[str], numbers) -> pa.Array:
        return pa.array(values, pa.string()).take(pa.array(numbers, mask=numbers < 0))

    def step(urls: pa.StructArray) -> dict:
        rule = sites.first_match(urls.field("written"))
        glob = blocked.first_match(urls.field("canonical_url"))
        return {
            "rule": pc.coalesce(urls.field("rule"), pick(names, rule)),
            "glob": pc.coalesce(urls.field("glob"), pick(globs, glob)),
            "verdict": pc.coalesce(urls.field("verdict"), pick(verdicts, rule)),
        }

    written = F.concat(F.lit("."), "host", "path").alias("written")
    forms = F.struct(written, "canonical_url", "rule", "glob", "verdict")
    schema = "rule string, glob string, verdict string"
    return with_struct_fields(rows, map_slices(forms, schema, lambda: step))


def _canonicalize_url(host: Column, path: Column, query: Column) -> Column:
    """``.host/path?query`` in lower case, so that one pattern covers all spellings of a URL.

    The leading dot, the first slash and the question mark are always there. User, port, fragment
    and doubled slashes go, and percent escapes are resolved.
    """

    def unescaped(part: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))), part
        )

    bare_host = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", ""
    )
    plain_path = F.regexp_replace(F.concat(F.lit("/"), unescaped(path)), "//+", "/")
    return F.lower(
        F.concat(F.lit("."), bare_host, plain_path, F.lit("?"), unescaped(query))
    )
