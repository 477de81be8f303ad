"""offerlens: Spark jobs for analysing how customers respond to marketing offers.

From customer profiles, an offer catalogue, an event log and logged model
scores, the package cleans, encodes and joins the data, builds one labelled
feature row per customer, profiles the results, makes repeatable splits, trains
and evaluates an offer-completion classifier with MLlib, reports on logged
model scores, and runs the event log as a stream.
"""

__version__ = "0.1.0"
