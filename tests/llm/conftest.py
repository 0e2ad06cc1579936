import os
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from fedstar.llm.queries import load_default_vocabulary

settings.register_profile("patient", deadline=None, database=None)
settings.load_profile("patient")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the folder that holds the tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the tokenizer files.")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return load_default_vocabulary(str(tokenizer_dir))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    """Load the reference tokenizer whose token ids the operators must reproduce."""
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture
def as_if_large(configured):
    """Simulate large inputs by disabling automatic broadcast joins and shuffle partition coalescing."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
