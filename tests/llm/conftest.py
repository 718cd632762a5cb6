import pytest
from tokenizers import Tokenizer

from casewire.llm.byte_bpe import resolve_tokenizer_path
from casewire.llm.plans import load_training_tokenizer


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_training_tokenizer(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that calls the tokenizers library and appends the EOS token ID."""
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 2]
