"""Pseudonyms keep format and validity, link equal values and can be reversed."""

import re
from functools import partial

from skyloom.llm.pseudonyms import Pseudonyms, luhn, pseudonymise

# All values here are made up for the tests.
VALUES = {
    "email": ["ann.lee+x@mail.example.com", "b7@example.org"], "secret": ["0123456789abcdef0123456789abcdef01234567"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"], "ip": ["192.0.2.17", "8.8.4.4"],
    "date": ["1999-12-31", "02/29/2024", "31.01.1980"], "ssn": ["123-45-6789"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "378282246310005"], "phone": ["+1 (017) 555-7713", "(202) 555-0147", "+49 30 1234567"],
}
CLEAN = ["version 3.0 of 2024", "1234567890123456", "300.1.2.3", "2023-02-30", "CC BY-NC 4.0.", "a@b", "DE00370400440532013000", "", "é 5 x"]


def test_formats_stay_and_values_change():
    names, back = Pseudonyms(b"k"), Pseudonyms(b"k", inverse=True)
    for values in VALUES.values():
        for value in values:
            text, count = names.replace(f"é {value}, {value}.")
            new = re.fullmatch(r"é (.+), (.+)\.", text)
            assert count == 2 and new[1] == new[2] != value
            assert re.sub("[A-Za-z]", "a", re.sub(r"\d+" if "." in value else r"\d", "0", new[1])).count(" ") == value.count(" ")
            assert back.replace(text) == (f"é {value}, {value}.", 2)
    for text in CLEAN:
        assert names.replace(text) == (text, 0)


def test_equal_cards_link_whatever_their_spacing():
    a, b = (Pseudonyms(b"k").card(v) for v in VALUES["card"][:2])
    assert a == b.replace(" ", "") and luhn(a[:-1]) == int(a[-1])


def test_values_beside_other_numbers_and_words():
    # Made up for the test.
    names, back = Pseudonyms(b"k"), Pseudonyms(b"k", inverse=True)
    card, other, iban = "4111 1111 1111 1111", "5500-0000-0000-0004", "ES91 2100 0418 4502 0005 1332"
    new, new_other, new_iban = names.card(card), names.card(other), names.iban(iban)
    date, ip, phone = (names.replace(v)[0] for v in ("2027-12-01", "192.0.2.17", "+1 202 555 0147"))
    for text, expected, count in [
        (f"{card} {other}", f"{new} {new_other}", 2), (f"{card} {card} {card}", f"{new} {new} {new}", 3), (f"{card} 12/27", f"{new} 12/27", 1), (f"{card} 123", f"{new} 123", 1),
        (f"12 {card}", f"12 {new}", 1), (f"no 7 {other} 7", f"no 7 {new_other} 7", 1), (f"AB12 {card}", f"AB12 {new}", 1),
        (f"{card} 2027-12-01 {card}", f"{new} {date} {new}", 3), (f"{card} 192.0.2.17", f"{new} {ip}", 2), (f"+1 202 555 0147 {card}", f"{phone} {new}", 2),
        (f"{iban} BIC", f"{new_iban} BIC", 1), (f"{iban} CODE X", f"{new_iban} CODE X", 1), (f"{iban} {card}", f"{new_iban} {new}", 2),
        ("41 11 11 11 11 11 11 11 2027", names.card("41 11 11 11 11 11 11 11") + " 2027", 1),
    ]:
        assert names.replace(text) == (expected, count), text
        assert back.replace(expected) == (text, count), text
    numbers = " ".join(map(str, range(100)))
    assert names.replace(numbers) == (numbers, 0)


def test_permutation_is_a_bijection():
    names, back = Pseudonyms(b"k"), Pseudonyms(b"k", inverse=True)
    for size in (1, 2, 10, 97, 1000):
        new = [names.permute(i, size, "x") for i in range(size)]
        assert sorted(new) == list(range(size)) and [back.permute(i, size, "x") for i in new] == list(range(size))
        assert size == 1 or all(a != b for a, b in enumerate(new))


def test_short_values_never_stay():
    names = Pseudonyms(b"k")
    assert all(not names.replace(f"{c}@example.org")[0].startswith(c) for c in "abcdefghijklmnopqrstuvwxyz0123456789")


def test_tables(spark):
    texts = [None, "", *CLEAN, *(v for values in VALUES.values() for v in values), "x " * 50_000 + "192.0.2.17"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced_before int")
    new = pseudonymise(docs, b"k")
    assert new.columns == docs.columns
    assert pseudonymise(new, b"k", make=partial(Pseudonyms, inverse=True)).orderBy("doc_id").collect() == docs.orderBy("doc_id").collect()
    counted = {r.doc_id: r.n_replaced for r in pseudonymise(docs, b"k", "n_replaced").collect()}
    assert sum(counted.values()) == sum(map(len, VALUES.values())) + 1
    assert pseudonymise(docs.limit(0), b"k").collect() == []
