"""URL filter: host rules first, then a weighted vocabulary found with Aho-Corasick.

A URL is blocked by a single strict term or by several different soft ones,
wherever they stand in it; rules look at host and path only.
Terms count only as whole words, so that place names or longer words that
contain one are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.session import read_table

#: Terms that block a URL on their own.  A hyphen stands for anything between two words of a phrase;
#: general words such as "free" count only in phrases.
ADULT_TERMS = (
    "adult-cams", "adult-dating", "adult-x", "adultfriendfinder", "bangbros", "bdsm", "bestiality", "blowjob", "blowjobs",
    "brazzers", "bukkake", "camgirl", "camgirls", "camsex", "chaturbate", "creampie", "cumshot", "deepthroat", "escorts",
    "fleshlight", "freeporn", "gangbang", "gayporn", "handjob", "hentai", "livejasmin", "livesex", "milf", "milfs", "onlyfans-leak",
    "phonesex", "porn", "porned", "pornhub", "porno", "pornos", "pornstar", "pornstars", "pornvideos", "redtube", "rule34",
    "sexcam", "sexcams", "sexchat", "sexshop", "sextape", "sexvideos", "spankbang", "stripchat", "threesome", "upskirt",
    "webcamsex", "x-rated", "xhamster", "xnxx", "xvideos", "xxx", "youporn",
)
GAMBLING_TERMS = (
    "baccarat", "bet-now", "bet365", "betonline", "blackjack", "bookmaker-bonus", "casino", "casinos", "free-bets", "free-spins",
    "freebets", "freespins", "jackpot-slots", "online-betting", "onlinecasino", "online-poker", "pokerstars", "slot-machines",
    "slots-bonus", "sportsbook", "videopoker",
)
SPAM_TERMS = (
    "ads-track", "ads-tracker", "adserver", "buy-backlinks", "buy-followers", "cheap-meds", "cheap-pills", "cheap-viagra",
    "click-farm", "content-farm", "doubleclick", "essay-writing-service", "fake-id", "generic-cialis", "levitra", "link-farm",
    "payday-loan", "payday-loans", "penis-enlargement", "replica-watches", "spam-farm", "viagra",
)
PIRACY_TERMS = (
    "cracked-apk", "crackz", "free-torrent", "keygen", "keygens", "nulled", "piratebay", "serial-keys", "serialz", "thepiratebay",
    "warez",
)
STRICT_TERMS = ADULT_TERMS + GAMBLING_TERMS + SPAM_TERMS + PIRACY_TERMS
#: Terms that are suspicious only together with others.
SOFT_TERMS = (
    "adult", "adults", "amateur", "babes", "bet", "bets", "betting", "bingo", "bonus", "boobs", "busty", "cam", "cams", "cheap",
    "cialis", "crack", "cracked", "dildo", "erotic", "erotica", "escort", "fetish", "gambling", "horny", "jackpot", "kinky", "lesbians",
    "lingerie", "loans", "lottery", "naked", "nude", "nudes", "nsfw", "orgasm", "pills", "poker", "roulette", "sex", "sexy", "slots",
    "slut", "spam", "stripper", "torrent", "torrents", "wager", "webcam", "webcams",
)
MIN_SOFT = 2

#: Host and path prefix with the verdict; a rule covers all subdomains of its host, and the longest rule wins.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_HOST = re.compile(r"([^/?#]*)([^?#]*)")
_BETWEEN = re.compile(r"[\W_]+")


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host, path = _HOST.match(rest).groups()
    return host.translate(_LOWER), path


def rule_for(host: str, path: str, rules: dict[str, list[str]]) -> str | None:
    """The longest rule that fits; ``rules`` maps a rule's host to its path prefixes."""
    labels = host.split(".")
    found = []
    for i in range(len(labels)):
        domain = ".".join(labels[i:])
        found += [domain + prefix for prefix in rules.get(domain, ()) if path.startswith(prefix)]
    return max(found, key=len, default=None)


def vocabulary(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    """One automaton for both kinds of terms."""
    automaton = ahocorasick.Automaton()
    for kind, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            automaton.add_word(term, (kind, term))
    automaton.make_automaton()
    return automaton


def count_terms(text: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Different strict and soft terms that stand in ``text`` as whole words."""
    text = _BETWEEN.sub("-", text)
    hits = set()
    for end, (kind, term) in automaton.iter(text):
        start = end + 1 - len(term)
        if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
            hits.add((kind, term))
    strict = sum(kind == "strict" for kind, _ in hits)
    return strict, len(hits) - strict


def judge_url(
    url: str | Column,
    rules: Sequence[tuple[str, str]] = RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = MIN_SOFT,
) -> Column:
    """A struct ``(host, path, rule, verdict, n_strict, n_soft)`` for a URL column."""
    verdicts = dict(rules)
    by_host: dict[str, list[str]] = {}
    for rule in verdicts:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append(slash + path)

    @F.arrow_udf("struct<host: string, path: string, rule: string, verdict: string, n_strict: int, n_soft: int>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = vocabulary(strict, soft)
        for urls in batches:
            rows = []
            for url in urls.to_pylist():
                host, path = split_url(url)
                rule = rule_for(host, path, by_host)
                n_strict, n_soft = count_terms(unquote(url or "").translate(_LOWER), automaton)
                verdict = verdicts[rule] if rule else "block" if n_strict or n_soft >= min_soft else "allow"
                rows.append((host, path, rule, verdict, n_strict, n_soft))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.StructArray.from_arrays(
                [pa.array(c, pa.string() if i < 4 else pa.int32()) for i, c in enumerate(columns)],
                ["host", "path", "rule", "verdict", "n_strict", "n_soft"],
            )

    return judge(url)


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    A null URL, or one without ``://``, has an empty host and path and meets no
    rule; terms count in the whole URL.
    """
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", judge_url("url").alias("u")).select("page_id", "u.*")
