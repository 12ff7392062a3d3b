"""caseflow: Spark jobs for municipal service-request ("case") data.

Fold a landed change feed into a typed case store, report resolution time,
volume and seasonality, extract map points, build and profile a feature table,
and train and evaluate a resolution-time forest. See the README.
"""
