-- The stream ends with what a batch analysis of the same lines gives.
${full_report}
