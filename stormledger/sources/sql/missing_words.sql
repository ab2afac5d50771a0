SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None']) AS word
