"""Load and validate tokenizer files.

Encoding and counting both require the tokens to be unchanged when a text is split at whitespace and
each piece is encoded separately. Other tokenizers are rejected to avoid incorrect results.
"""

import json
from pathlib import Path

from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from tallyline.session import register_module_by_value

register_module_by_value(__name__)

SPACE_MARKER = "▁"
# Supported BPE variants: byte-level BPE preserves whitespace; the other drops it and uses an end-of-word suffix.
BYTE_LEVEL, WORD_ENDS = "byte level", "word ends"


def extract_pretokenizer(config: dict) -> str:
    """Return the ``tokenizers`` config as JSON with an empty vocabulary, for normalising and splitting only."""
    return json.dumps(
        config
        | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
    )


def _is_byte_level(config: dict) -> bool:
    pretokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    return (
        pretokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not (
            pretokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def _marks_word_ends(config: dict) -> bool:
    pretokenizer = Tokenizer.from_str(extract_pretokenizer(config)).pre_tokenizer
    if (
        config["decoder"]
        or not config["model"].get("end_of_word_suffix")
        or not pretokenizer
    ):
        return False
    return [word for word, _ in pretokenizer.pre_tokenize_str("a b\nc")] == [
        "a",
        "b",
        "c",
    ]


def detect_bpe_kind(config: dict) -> str:
    """Classify a parsed ``tokenizers`` file as ``BYTE_LEVEL`` or ``WORD_ENDS``, or raise ``ValueError``."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError(
            "only BPE that applies all its merges, without a prefix for inner pieces, is supported"
        )
    for token in added_tokens:
        if (
            token["single_word"]
            or token["normalized"]
            or token["content"].split() != [token["content"]]
        ):
            raise ValueError(
                "added tokens must match as they are written, anywhere, and hold no white space"
            )
    if _is_byte_level(config):
        return BYTE_LEVEL
    if _marks_word_ends(config):
        return WORD_ENDS
    raise ValueError(
        "BPE must work on the unchanged bytes, or else mark word ends and drop white space"
    )


def load_pretoken_model(path: str) -> bytes:
    """Validate a SentencePiece model and return it serialised with the dummy prefix (leading space) disabled."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    normalizer_spec = model.normalizer_spec
    if (
        model.trainer_spec.model_type != model.trainer_spec.BPE
        or not (model.trainer_spec.byte_fallback and normalizer_spec.add_dummy_prefix)
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or any(
            {SPACE_MARKER, "\n"} & set(entry.piece.lstrip(SPACE_MARKER))
            for entry in model.pieces
        )
    ):
        raise ValueError(
            f"{path} is not a byte-fallback BPE model that leaves texts as they are and splits at words"
        )
    normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()
