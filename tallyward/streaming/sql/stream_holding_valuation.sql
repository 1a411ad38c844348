SELECT * FROM fct_holding
