"""forecourt: fuel-retail and card-fraud analytics as Spark DataFrame jobs.

The package turns operational fuel-station tables (coupon, card, cash and
swipe sales, tank stock, competitor prices, companies, card holders and
coupons) into daily sales reports, dashboard tables and roll-ups, and runs a
card-fraud study (profiling, features, a stratified split, two
classifiers, evaluation and scoring).

Every operator is a plain function from DataFrames to a DataFrame, built
from Spark's own expressions so that Catalyst can prune, push down and plan
it at cluster scale.

Subpackages:

* ``sources``   - declared-schema readers and writers (Parquet, JDBC, CSV).
* ``functions`` - small Column helpers shared by the operators.
* ``operators`` - reports, dashboard tables, roll-ups, profiling and ML.
* ``plans``     - whole jobs: the nightly extract, the dashboard refresh,
  the fraud study, and one ``(spark, data_dir)`` entry per query.
* ``streaming`` - Structured Streaming versions of the sales reports and
  of fraud scoring.
"""

__version__ = "0.1.0"
