"""Distributed quantile regression with gradient-boosted symmetric trees.

MLlib's boosted trees support neither quantile loss nor missing values, so this package implements
its own estimator: gradient boosting (Friedman, 2001) with symmetric trees and ordered target
statistics (Prokhorenkova et al., 2018), grown from histograms that Spark aggregates over all rows
(Panda et al., 2009).
"""
