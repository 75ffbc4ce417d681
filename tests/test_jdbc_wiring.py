"""The JDBC reader and writer hand URL, table and options to Spark's JDBC source.

No database is available to the tests, so the URL names a scheme no driver
accepts; reaching Spark's "no suitable driver" error shows the call got as far
as opening a connection with the given URL.
"""

from __future__ import annotations

import pytest

from ledgerline.sources import read_jdbc

URL = "jdbc:no-such-database:sales"


def test_read_jdbc_reaches_the_jdbc_source(spark):
    with pytest.raises(Exception, match="(?i)suitable driver"):
        read_jdbc(spark, URL, "customer_accounts", "reader", "not-a-real-secret", fetchsize="1000").schema
