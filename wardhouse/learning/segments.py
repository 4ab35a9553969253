"""Segment patients by their clinic usage patterns."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import days_between
from wardhouse.models import tables as t
from wardhouse.models.terms import REPORTING_DATE
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables


def segment_patients(
    tables: Tables, as_of: date = REPORTING_DATE, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster patients by appointment recency, frequency, completion rate and lifetime revenue.

    The four features are standardized and clustered with k-means. Segments are numbered from 0 in descending order
    of mean log revenue. Patients without a dated appointment are excluded. If all remaining patients have identical
    features, they are assigned to segment 0.
    """
    features = {
        "recency_days": days_between("last_appointment_at", F.lit(as_of)),
        "log_appointments": F.log("total_appointments"),
        "completed_share": F.col("completed_appointments")
        / F.col("total_appointments"),
        "log_revenue": F.log1p(
            F.greatest(F.col("lifetime_revenue_usd").cast("double"), F.lit(0.0))
        ),
    }
    active_patients = tables[t.DIM_PATIENTS].filter(F.isnotnull("last_appointment_at"))
    patients = materialize(
        active_patients.withColumns(features).select("patient_id", *features)
    )
    if not any(patients.agg(*[F.min(name) < F.max(name) for name in features]).first()):
        return patients.withColumn("segment", F.lit(0))

    stages = [
        VectorAssembler(inputCols=list(features), outputCol="measured"),
        StandardScaler(inputCol="measured", outputCol="scaled", withMean=True),
        KMeans(
            featuresCol="scaled",
            predictionCol="cluster",
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=0.01,
        ),
    ]
    model = Pipeline(stages=stages).fit(patients)
    revenues = [centroid[-1] for centroid in model.stages[-1].clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(revenues)), key=revenues.__getitem__, reverse=True
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("cluster")) - 1
    return model.transform(patients).select(
        *patients.columns, segment.cast("int").alias("segment")
    )
