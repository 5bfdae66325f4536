import pytest

from basketweave import settings
from basketweave.llm.slabs import SLAB_BYTES


@pytest.fixture(scope="session")
def scattered(spark):
    """Create a session that splits small inputs into many slabs and blocks and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set(SLAB_BYTES.key, 2000)
    session.conf.set(settings.BROADCAST_ROWS.key, 0)
    session.conf.set(settings.BLOCK_ROWS.key, 7)
    session.conf.set(settings.SHUFFLE_PARTITIONS.key, 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "scattered"])
def any_session(request):
    return request.getfixturevalue(request.param)
