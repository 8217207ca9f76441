"""Secrets and URL verdicts of whole tables against plain searches."""

import hashlib
import re

from tarn.llm.secrets import document_secrets
from tarn.llm.url_filter import RULES, page_url_verdicts

BASE = [
    ("assign", re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile("([0-9a-f]+)"), 24),
]


def test_secrets_of_documents(spark, sf_odd):
    texts = {}
    for row in spark.read.parquet(f"{sf_odd}/documents.parquet").collect():
        texts.setdefault(row.doc_id, []).append(row.text)
    seen = 0
    for row in document_secrets(spark, sf_odd).collect():
        if len(texts[row.doc_id]) > 1:
            continue
        spans = [
            (m.start(), order, m.end(), kind)
            for order, (kind, pattern, least) in enumerate(BASE)
            for m in pattern.finditer(texts[row.doc_id][0] or "")
            if len(m[1]) >= least
        ]
        base = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = tuple(sum(kind == k for *_, k in spans) for kind, *_ in BASE)
        assert (row.n_assign, row.n_access, row.n_hex) == counts and row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(row.spans.split(","))
        seen += len(spans)
    assert seen > 10


def test_verdicts_of_pages(spark, sf_odd):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf_odd}/pages.parquet").collect()}
    rows = page_url_verdicts(spark, sf_odd).collect()
    assert len({r.rule for r in rows}) > 2
    for row in rows:
        found = re.match(r".*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "", re.DOTALL)
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fitting = []
        for rule, verdict in RULES:
            domain, _, start = rule.partition("/")
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{start}"):
                fitting.append((len(rule), rule, verdict))
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == max(fitting)[1:] if fitting else row.rule is None and row.verdict in ("allow", "block")
