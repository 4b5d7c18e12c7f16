"""Jobs: named compositions of sources and operators, each taking ``(spark, base)``.

``base`` is the folder holding the landed tables.  Every job returns a lazy
DataFrame; jobs that must persist outputs also take an ``out_dir``.
"""
