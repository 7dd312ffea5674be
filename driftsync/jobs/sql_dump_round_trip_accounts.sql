SELECT * FROM account_src
