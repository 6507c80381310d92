"""Personal data against Python's own regular expressions, URL rules against a plain loop.
All addresses, numbers and accounts are made up for the test."""

import re

from tessera.llm import pii, url_rules

TEXTS = [
    None, "", "no data here",
    "mail a.b+c@mail.example.com, x@y z@w.de. a@b.c-d@e.f and é ü \U0001f600 q_r@s.co.uk;",
    "ips 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0004 10.0.0.1\u0001 9.9.9.9",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112; 4242424242424242 1 2 0000000000000000000000",
    "+1 (988) 555-2485 or +49 30 1234567.. +12 +1234567890123456",
    "account GB82 WEST 1234 5698 7654 32 but not GB82 WEST 1234 5698 7654 33",
    "phone 555-123-4567 yet order 555-123-4567 " + "x" * 50 + " 555-123-4567",
    "a" * 60000 + "1" * 60000 + "." * 2000, "a@" + "b." * 20000 + "c", "@" * 3000 + "\n" + "+1" * 3000,
]


def luhn(number):
    total = 0
    for i, d in enumerate(map(int, reversed(number))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain(text):
    number = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+" if len(text) > 10000 else r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_spans_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r.spans for r in pii.find_spans(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [(x.kind, x.start, x.end) for x in rows[i] if x.kind in pii.BASE_KINDS] == plain(text or ""), i
    assert [x.value for x in rows[7] if x.kind == "account"] == ["GB82 WEST 1234 5698 7654 32"]
    assert [x.start for x in rows[8] if x.kind == "local_phone"] == [6, 29]  # "phone" is near both


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "write to é@x a@b.com or 10.0.0.1!", "k"), (2, None, "k"), (3, "plain", None)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in pii.redact(docs).collect()}
    assert rows[1].text == "write to é@x [EMAIL] or [IP]!"
    assert (rows[2].text, rows[3].text, rows[1].spans) == (None, "plain", "k")


def test_longest_rule_wins(spark):
    urls = ["http://WWW.Example.com/en/x?y", "https://example.com/en/", "http://a.example.com/en", "http://com/", "http://x.com", "http://b.net/fr/#a", "ftp://b.net/de/", "nothing", None, "http://notexample.com/en/", "http://x.com?/en/", "http://b.net/fr/#a", "://net/es/", "http://" + "a." * 3000 + "net/es/" + "b/" * 3000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.CRAWL_RULES)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0].lower()
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.CRAWL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url


def test_no_pages_and_no_rules(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(empty, url_rules.rule_table(spark, url_rules.CRAWL_RULES)).count() == 0
    one = spark.createDataFrame([(1, "http://x.com/")], "page_id long, url string")
    assert url_rules.judge_urls(one, url_rules.rule_table(spark, [])).first().verdict == "allow"
