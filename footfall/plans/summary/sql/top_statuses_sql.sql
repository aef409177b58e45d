-- SQL on the view gives what the DataFrame report gives.
${top_statuses}
