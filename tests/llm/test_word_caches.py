from __future__ import annotations

from dropmart.llm import line_dedup, packing
from dropmart.llm.bpe import tokenizer_definition


def test_a_worker_forgets_the_words_of_the_work_before():
    line_dedup.word_hashes("some words of a line")
    encoder = packing._shared_encoder(tokenizer_definition("byte_bpe_50k.json"))
    assert not line_dedup._word_hashes
    encoded = encoder.encode("some words of a text")
    assert packing._shared_encoder(tokenizer_definition("byte_bpe_50k.json")).first
    line_dedup.word_hashes("some words of a line")
    assert not encoder.first and not encoder.later and encoder.encode("some words of a text") == encoded
