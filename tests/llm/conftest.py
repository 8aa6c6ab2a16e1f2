import os

import pytest
from tokenizers import Tokenizer

from clickledger.operators.lookup import BROADCAST_SETTING


@pytest.fixture(scope="session")
def tokenizer_of():
    return lambda filename: Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with broadcast joins disabled, forcing shuffle joins."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
