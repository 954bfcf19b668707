"""Fixed rules equal their plain patterns, and what they teach finds identifiers that they miss.

All names, numbers and addresses are made up for these tests.
"""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from mercato.llm.personal_data import KINDS, digits_of, find_personal_data, has_check_digit, rule_spans
from mercato.llm.queries import personal_data
from tests.llm.corpus import documents, odd_rows, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FITS = {
    "email": lambda text: True,
    "ip": lambda text: all(int(part) <= 255 for part in text.split(".")),
    "card": lambda text: 13 <= len(digits_of(text)) <= 19 and has_check_digit(digits_of(text)),
    "phone": lambda text: 9 <= len(digits_of(text)) <= 15,
}


def plain_spans(text):
    return [(k, *m.span()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if FITS[kind](m.group())]


PIECES = st.sampled_from(["1.2.3.4", "300.1.1.1", ".5", "4111 1111 1111 1111", "4111-1111-1111-1111", "79927398713", "0", " ", "  ", "-", "+", "+1 (555) 010-7788", "a@b.co", "@", ".", "é", "x", "\n", "(", "1234567890123456789"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=9).map("".join))
def test_rules_equal_plain_patterns(text):
    assert rule_spans(text)[0] == plain_spans(text)


def card(draw):
    digits = "4" + "".join(draw.choices("0123456789", k=14))
    return next(digits + last for last in "0123456789" if has_check_digit(digits + last))


def phone(draw):
    return f"+1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"


def test_seeds_teach_forms_and_neighbouring_words(spark):
    draw = random.Random(4)
    texts = [f"{prose(i, 9)} {card(draw)} {prose(i + 500, 5)} {phone(draw)} ende" for i in range(60)]
    texts += [f"{prose(i, 9)} kontonummer 4{draw.randrange(10**14, 10**15)} {prose(i + 500, 5)}" for i in range(60)]
    texts += [f"{prose(i, 6)} rufnummer +49 {draw.randrange(10**8, 10**9)} {prose(i, 4)}" for i in range(40)]
    pair, joined, spoken, order = f"x {card(draw)} {card(draw)} y", f"x {phone(draw)} 4711 0815 y", "die rufnummer 089 5550 4711 gilt", "x 4111111111111112 y"
    rows = [(i, text, "de", "s", 0, 1, None, None, None) for i, text in enumerate([*texts, pair, joined, spoken, order])]
    found = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    said = lambda i: [(KINDS[s.kind], rows[i][1][s.start : s.end]) for s in found[i].learned]
    n = len(texts)
    assert not found[n].base and said(n) == [("card", pair[2:18]), ("card", pair[19:35])]
    assert not found[n + 1].base and said(n + 1) == [("phone", joined[2:19])]
    assert said(n + 2) == [("phone", "089 5550 4711")]
    assert not found[n + 3].base and not said(n + 3)


def test_odd_rows(spark):
    docs = documents(spark, [*odd_rows(), (13, "1 " * 30_000 + "@" * 5_000 + "a" * 50_000 + " 1.2.3.4", None, None, 0, 1, None, None, None)])
    found = find_personal_data(docs).collect()
    assert len(found) == docs.count() and sum(len(r.base) for r in found) == 1 and not any(r.learned for r in found)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_table_of_all_documents(spark, scratch):
    text = "a@b.co 4111 1111 1111 1111, 1.2.3.4 +1 (555) 010-7788 1.2.3.5"
    documents(spark, [(1, text, None, None, 0, 1, None, None, None), (2, None, None, None, 0, 1, None, None, None)]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data(spark, scratch).collect()}
    said = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in plain_spans(text))
    assert rows[1][1:5] == (1, 2, 1, 1) and rows[1].spans == said
    assert rows[1].base_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert rows[2][1:5] == (0, 0, 0, 0) and rows[2].spans == ""
