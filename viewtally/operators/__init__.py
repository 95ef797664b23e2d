"""DataFrame-to-DataFrame transformations.

Most take ``by``, a list of grouping columns, so a single query plan covers any number of groups,
such as days and titles. All are independent of where their input is stored.

``views`` refers to rows of the interactions table as returned by ``Inputs.views`` and ``as_views``,
with calendar columns and additive counts. Audience metrics, time profiles and rankings sum those
counts, so they also accept views pre-aggregated by ``kpis.sum_additive_counts``.
"""
