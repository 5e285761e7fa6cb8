"""Building blocks for the operators.

Except for ``kernels``, these modules take and return Spark SQL expression strings for ``selectExpr`` or ``expr``.
An expression over all features has hundreds of nodes. A string is sent to the JVM in one call, whereas ``Column``
objects need several Py4J calls per node, which would take longer than running most reports.
"""
