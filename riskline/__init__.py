"""riskline: loan-default analytics on Spark.

Ingests and audits consumer-loan extracts, rolls repayment histories up into
applicant features, screens for target leakage, fits reusable cleaning and
encoding stages, trains class-weighted boosted trees and scores batches or
streams with a default probability, a risk band and SHAP reason codes.
"""

__version__ = "0.1.0"
