SELECT mesdatper, ano, mes, servico, prestadora, cn, cod_ibge, places.uf, cod_uf, places.municipio AS cidade,
       ind1, ind2, ind3, ind4, ind5, ind6, ind7, ind8, numero_medidas, numero_coletores, validade_estatistica
FROM places JOIN staged_indicators ON codigo_ibge = cod_ibge AND mesdatper >= 202407
