from pyspark.sql import functions as F


def test_missing_checkpoint_setting_is_an_error_on_a_cluster(monkeypatch):
    import pytest

    from emolens import session

    class Cluster:
        class conf:
            get = staticmethod(lambda *_: None)

        class sparkContext:
            master = "spark://host:7077"
            getConf = staticmethod(lambda: Cluster.conf)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(Cluster)
