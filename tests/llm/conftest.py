"""Texts that tokenizers and word operators tend to get wrong, made up for the tests."""

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n \t", "a", "Hello it's  über 12 !!\r\n day", "I'LL  they'll 's's", "ΑΣ ΑΣ. İstanbul ǅ",
    "é Å ﬁ ½ ²", "中文字 テスト 한국어 😀😀 ok", "x<|endoftext|>y <|startoftext|> <|end", "a b c\u0085d\x1ce",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "-" * 3000, "the same words " * 5000, "\U000107bb new letters ꟎", "\x00 nul",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
