"""Secrets in long texts without a break, and formats of keys. All keys are made up for the tests."""

import time

import numpy as np
import pytest

from starweave.llm import secret_scan
from starweave.llm.secret_scan import RULES, Scanner

SCANNER = Scanner()


@pytest.mark.parametrize("filler", ["xyz ", "0a", "eyJ", "eyJa.eyJb", "token ", "-----BEGIN RSA "])
def test_a_million_characters_without_a_break(filler):
    key = " AKIA" + "Z9" * 10 + " "
    text = (filler * 1_000_000)[:500_000] + key + (filler * 1_000_000)[:500_000]
    start = time.perf_counter()
    spans = SCANNER.scan([text])[0]
    assert time.perf_counter() - start < 5
    assert ("access", 500_001, 500_025) in spans


def test_pieces_see_what_one_pass_sees(monkeypatch):
    """A walk byte by byte through the same table finds the same rules in every stretch."""
    monkeypatch.setattr(secret_scan, "STRETCH", 32)
    monkeypatch.setattr(secret_scan, "PIECES", 3)
    parts = ["token", " ", "=", "abcdef", "eyJ", ".", "AKIA", "Z9" * 9, "0a" * 13, "-----BEGIN ", "RSA ", "PRIVATE KEY-----"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, size=n)).encode() for n in rng.integers(1, 120, 200)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    want = []
    for text in texts:
        state = seen = 0
        for byte in text:
            state = int(SCANNER._table[state + byte])
            seen |= int(SCANNER._marks[state >> 8])
        want.append(seen)
    assert len(set(want)) > 5
    assert SCANNER._seen(data, np.cumsum(lengths) - lengths, lengths).tolist() == want


def test_published_formats():
    keys = {
        "github_fine": "github_pat_" + "a1_" * 28,
        "gitlab": "glpat-" + "aB3-_" * 4,
        "google": "AIza" + "aB3-_" * 7,
        "stripe": "sk_live_" + "aB3" * 8,
        "sendgrid": "SG." + "aB3-_x" * 4 + "." + "aB3-_x" * 8,
        "npm": "npm_" + "aB3" * 12,
        "pypi": "pypi-AgE" + "aB3-_" * 12,
        "digitalocean": "dop_v1_" + "0a" * 32,
        "shopify": "shpat_" + "0a" * 16,
    }
    assert set(keys) <= set(RULES)
    for kind, key in keys.items():
        assert (kind, 3, 3 + len(key)) in SCANNER.scan([f"An {key}, then"])[0]
        assert kind not in [s[0] for s in SCANNER.scan([f"An {key[: len(key) // 2]}, then"])[0]]
