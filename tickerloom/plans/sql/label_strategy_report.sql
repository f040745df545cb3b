-- What trading on each labelling method would earn.
SELECT * FROM report_of_label_accounts
