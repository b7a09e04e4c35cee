"""Naive Bayes text classification on DataFrames and ``pyspark.ml``.

* ``encoding``  -- label index, tokens, term vocabulary, term counts and the fitted encoder.
* ``splits``    -- train/test split and cross-validation folds by a hash of the row key.
* ``bayes``     -- multinomial Naive Bayes coefficients, MLlib fitting and scoring.
* ``pr_curve``  -- area under the precision-recall curve, exact or binned, per group.
* ``tuning``    -- the smoothing grid scored on every fold in one DataFrame query.
* ``persist``   -- the model folder: encoder, classifier, coefficients, settings, grid.
"""
