"""Drug-poisoning surveillance on emergency-department visits and pharmacy dispensings, on Spark.

The package is a set of ``DataFrame -> DataFrame`` jobs that chain with ``df.transform``:

* ``toxsurv.functions``: column expressions (cleaning, ICD and ATC labelling) and the rule data they use.
* ``toxsurv.sources``: readers for the visit, dispensing and area-lookup extracts, and table writers.
* ``toxsurv.operators``: labelling, trend, drug-use, linkage and profile jobs.
* ``toxsurv.plans``: end-to-end studies and the named queries over a folder of tables.
* ``toxsurv.streaming``: incremental monthly dispensing counts as extract files arrive.
"""

__version__ = "0.1.0"
