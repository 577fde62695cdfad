from tests.conftest import root, spark
