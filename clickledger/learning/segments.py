"""K-means segmentation of users by channel mix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import CHANNELS
from clickledger.functions.identifiers import USER_KEY
from clickledger.operators.kmeans import fit_centres, nearest_centre
from clickledger.storage.scratch import materialize

SHARE_COLUMNS = tuple(f"{channel}_share" for channel in CHANNELS)


def segment_users(touchpoints: DataFrame) -> DataFrame:
    """Compute each known user's share of touchpoints per channel and assign one of five segments.

    K-means is initialised with one centroid per channel and can only improve on that clustering.
    It runs on the distinct channel mixes, of which there are far fewer than users.
    """
    share_exprs = (
        F.expr(f"count_if(channel = '{channel}') / count(*) AS {share_column}")
        for channel, share_column in zip(CHANNELS, SHARE_COLUMNS)
    )
    identified_touchpoints = touchpoints.filter(F.isnotnull(USER_KEY))
    users = materialize(
        identified_touchpoints.groupBy(USER_KEY).agg(
            F.count("*").alias("touchpoints"), *share_exprs
        )
    )
    channel_mixes = materialize(
        users.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("users"))
    )
    centroids = fit_centres(
        channel_mixes, SHARE_COLUMNS, "users", start=np.eye(len(SHARE_COLUMNS)).tolist()
    )
    return users.withColumn("segment", nearest_centre(SHARE_COLUMNS, centroids))
