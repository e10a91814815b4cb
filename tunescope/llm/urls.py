"""URL filters: host rules, and a weighted vocabulary for everything that no rule covers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict (allow or block) on a host with all its subdomains, for paths with a prefix."""

    host: str
    path: str
    verdict: str


#: Terms that reject a URL alone, in lower case: pornography, gambling, prescription drugs without one, and pirated software.
STRICT_TERMS = (
    "bdsm", "blackjack", "camgirl", "camgirls", "camsex", "casino", "casinos", "cialis", "erotik", "escorts", "fetish", "gangbang",
    "hardcore", "hentai", "keygen", "kamagra", "levitra", "milf", "nulled", "onlyfans", "payday-loans", "porn", "porno", "pornos",
    "sexcam", "sexcams", "sportsbook", "tramadol", "viagra", "warez", "xanax", "xxx",
)
#: Terms that reject a URL only if it has several different ones, in lower case: each is common on such sites, and found on others.
SOFT_TERMS = (
    "adult", "amateur", "babes", "bet", "bets", "betting", "bingo", "cams", "crack", "cracked", "dating", "escort", "hookup", "jackpot",
    "lottery", "naked", "nude", "nudes", "payday", "pharmacy", "pills", "poker", "rx", "serial", "sex", "sexy", "singles", "slot",
    "slots", "steroids", "teen", "torrent", "torrents", "vip", "wager", "webcam",
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (after the first ``://``, A-Z in lower case) and path of a URL; both empty for a null or
    a string without ``://``."""
    _, found, rest = (url or "").partition("://")
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host, path = rest[:end], rest[end:]
    end = min((i for i in map(path.find, "?#") if i >= 0), default=len(path))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path[:end]


def _rule_for(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule that covers a page: looked up by the host and each of its parents."""
    names = host.split(".")
    found = (r for i in range(len(names)) for r in rules.get(".".join(names[i:]), ()) if path.startswith(r.path))
    return max(found, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def _terms_in(url: str, automaton: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    """The strict and the soft terms of a URL that stand between characters other than letters and
    digits."""
    found: tuple[set[str], set[str]] = (set(), set())
    for end, (term, soft) in automaton.iter(url):
        start = end - len(term) + 1
        if not (start and url[start - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
            found[soft].add(term)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, min_soft: int = 2) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url; other columns are ignored).

    The longest rule for a page's host and path decides. Without one, an Aho-Corasick automaton
    finds all terms of the vocabulary in the URL in one pass: one strict term or ``min_soft``
    different soft ones block it. Returns page_id, host, path, rule (host and path prefix, else
    null), verdict, strict_terms and soft_terms (how many different ones; null where a rule decided).

    A null URL, or one without ``://``, has an empty host and path, fits no rule, and is judged by its
    terms. Repeated rows are judged alike; an empty table gives an empty result. Rules and terms are
    sent to every task: they are lists that people keep. Of two equal rules the first counts.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term, kind in [*((t, 1) for t in soft), *((t, 0) for t in strict)]:
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule = _rule_for(host, path, by_host)
                if rule:
                    rows.append((host, path, rule.host + rule.path, rule.verdict, None, None))
                else:
                    hard, mild = _terms_in((url or "").lower(), automaton) if len(automaton) else ((), ())
                    rows.append((host, path, None, "block" if hard or len(mild) >= min_soft else "allow", len(hard), len(mild)))
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *columns], names=["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    schema = "page_id long, host string, path string, rule string, verdict string, strict_terms int, soft_terms int"
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(run, schema)
