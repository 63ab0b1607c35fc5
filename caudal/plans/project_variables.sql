-- Variables of each project in one budget year; the year is the parameter :year.
-- The table project_variables exists when the script starts, and its rows are replaced.
CREATE OR REPLACE TEMP VIEW project_loads AS
  SELECT DISTINCT ANO_EJE, COD_UNICO, SEC_EJEC, MES_EJE, FUENTE_FINANC, ID_CLASIFICADOR, FECHA_CARGA
  FROM daily_spending WHERE COD_UNICO IS NOT NULL;

INSERT OVERWRITE project_variables
  SELECT COD_UNICO,
         count(DISTINCT SEC_EJEC) AS UNIDADES,
         count(DISTINCT MES_EJE) AS MESES,
         count(DISTINCT FUENTE_FINANC) AS FUENTES,
         count(DISTINCT ID_CLASIFICADOR) AS CLASIFICADORES,
         min(MES_EJE) AS PRIMER_MES,
         max(FECHA_CARGA) AS ULTIMA_CARGA
  FROM project_loads WHERE ANO_EJE = :year GROUP BY COD_UNICO;
